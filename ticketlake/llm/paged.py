"""Sum aggregations and lookups over very large sets of small integer keys, such as n-grams of word ids.

With one Spark row per key, row overhead would be several times the size of the key. Keys are therefore shuffled in
pages: one row holds all distinct keys that an input block has for one shard, as packed integers per column. Keys are
deduplicated per block and hash-partitioned on the whole key, so frequent words or phrases do not cause skew between
shards. Pages are sliced from a single buffer with no per-page Python code; with many shards and small pages, the cost
approaches that of plain rows.

Pages store short keys, whose last column is divided by the shard count; the remainder is recovered from the shard. This
saves about as much space as sorting and delta-encoding the keys, and the sort would take longer than everything else.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    counting_argsort,
    last_occurrence_indices,
    lengths_to_offsets,
    inverse_indices,
    representative_indices,
    row_hash32,
)
from ticketlake.llm.staging import BucketSpec, stored, write_table
from ticketlake.llm.texts import slice_bytes
from ticketlake.sources.storage import StoragePath

Columns = list[np.ndarray]

KEYS_PER_SHARD = 300_000
SHARDS_PER_TASK = 8
PAGE = "array<binary>"

_PAGES = f"shard long, block long, keys {PAGE}, values {PAGE}"
# Sentinel `block` value for a shard's own page, which is stored in the same table as its replies to the blocks.
_OWN_PAGE = -1
_SHAPE_FILE = "_shape.json"
# Format version of saved tables. Covers the page layout and the hash functions used for keys and shards.
_FORMAT = 2

# Header of each page column: the value count, and the byte widths of the low and high parts as two hex digits.
_HEAD = np.dtype([("count", "<u4"), ("widths", "u1")])
_WIDTHS = (1, 2, 4, 8)


@dataclass(frozen=True)
class PagedTable:
    """A table of `width` integer values per key, stored as one page per shard and bucketed by shard.

    `replies` give each contributing block the values of the keys it added, which avoids a separate lookup.
    Lookups are distributed across `copies` replicas of each shard.
    """

    pages: DataFrame
    shards: int
    width: int
    replies: DataFrame | None = None
    tallies: DataFrame | None = None
    copies: int = 1

    def tally(self) -> dict[int, int]:
        """Return the element-wise sums of the per-shard tallies computed when the table was built."""
        return dict(
            self.tallies.select(F.posexplode("tally"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )

    def only(self, start: int, width: int) -> PagedTable:
        """Return a table with the same keys and only the `width` value columns beginning at `start`."""
        return PagedTable(
            self.pages.withColumn("values", F.slice("values", start + 1, width)),
            self.shards,
            width,
        )

    def serving(self, key_count: int) -> PagedTable:
        """Return the table with enough replicas to look up `key_count` keys, at most about `KEYS_PER_SHARD` each."""
        return replace(self, copies=max(1, get_shard_count(key_count) // self.shards))


class Lookup(NamedTuple):
    """A lookup of `keys_of(block)` in a table. Set `added` to reuse its replies if blocks added exactly these keys."""

    table: PagedTable
    keys_of: Callable[[pa.Table], Columns]
    added: bool = False


def get_shard_count(key_count: int) -> int:
    """Return the number of shards needed to stay within `KEYS_PER_SHARD`."""
    return max(1, math.ceil(key_count / KEYS_PER_SHARD))


def get_task_count(spark: SparkSession, shards: int) -> int:
    """Return the number of tasks for the given shard count, using all cores when there are enough shards."""
    return max(
        math.ceil(shards / SHARDS_PER_TASK),
        min(shards, 2 * spark.sparkContext.defaultParallelism),
    )


def pack_pages(columns: Columns, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode columns of integers from 0 to 2**63 - 1 as a single page, or as one page per range of `offsets`."""
    offsets = lengths_to_offsets([len(columns[0])]) if offsets is None else offsets
    page_count, width = len(offsets) - 1, len(columns)
    encoded = pa.concat_arrays([_encode_pages(column, offsets) for column in columns])
    if page_count > 1 and width > 1:
        encoded = encoded.take(
            np.arange(width * page_count).reshape(width, page_count).T.ravel()
        )
    return pa.ListArray.from_arrays(
        np.arange(page_count + 1, dtype=np.int32) * width, encoded.cast(pa.binary())
    )


def unpack_pages(pages: pa.ChunkedArray) -> Columns:
    """Decode one or more pages into columns, concatenated in page order."""
    return _decode_pages(pages)[0]


def decode_full_keys(pages: pa.ChunkedArray, shard: int, shards: int) -> Columns:
    """Reconstruct full keys from the short keys in the pages of `shard`, given the total number of `shards`."""
    *leading_columns, quotients = short_keys = unpack_pages(pages)
    remainders = shard - _hash_partition(short_keys, shards)
    remainders += (remainders < 0) * np.int32(shards)
    return [
        *leading_columns,
        _downcast(quotients.astype(np.int64) * shards + remainders),
    ]


def sum_by_key(
    blocks: DataFrame,
    key_value_func: Callable[..., tuple[Columns, Columns]],
    shards: int,
    width: int = 1,
    finalize: Callable[[int, Columns], Columns] = lambda _, sums: sums,
    lookups: Sequence[Lookup] = (),
    reply: bool = True,
    tally: Callable[[Columns], Sequence[int]] = lambda _: (),
) -> PagedTable:
    """Call `key_value_func` on each block as in `map_with_lookups`, sum its values by key and store the result.

    `finalize` maps a shard's id and sums to its `width` value columns, and `tally` reduces those to a few statistics.
    """

    def aggregate_block(block: pa.Table, *lookup_values: np.ndarray) -> pa.Table:
        keys, values = key_value_func(block, *lookup_values)
        assignment = _assign_shards(keys, shards)
        return _build_shard_messages(
            block,
            assignment,
            values=_sum_by_index(values, assignment.places(), len(assignment.rows)),
        )

    def merge_shard(pages: pa.Table) -> pa.Table:
        shard, (keys, offsets) = pages["shard"][0].as_py(), _decode_pages(pages["keys"])
        last_indices = last_occurrence_indices(keys)
        distinct_rows = representative_indices(last_indices)
        inverse = inverse_indices(distinct_rows, last_indices)
        values = finalize(
            shard,
            _sum_by_index(unpack_pages(pages["values"]), inverse, len(distinct_rows)),
        )
        values = list(map(_downcast, values))
        nonzero = np.flatnonzero(reduce(np.bitwise_or, values) != 0)
        # A sorted column compresses far better.
        nonzero = nonzero.take(
            counting_argsort(keys[0].take(distinct_rows.take(nonzero)))
        )
        nonzero_rows = distinct_rows.take(nonzero)
        nonzero_values = [column.take(nonzero) for column in values]
        shard_page = {
            "keys": pack_pages([column.take(nonzero_rows) for column in keys]),
            "values": pack_pages(nonzero_values),
            "tally": pa.array([tally(nonzero_values)], pa.list_(pa.int64())),
        }
        tables = [pa.table({"shard": [shard], "block": [_OWN_PAGE], **shard_page})]
        if reply:
            replies = pack_pages([column.take(inverse) for column in values], offsets)
            tables.append(
                pages.select(["shard", "block"]).append_column("values", replies)
            )
        return pa.concat_tables(tables, promote_options="default")

    # Use one task per bucket so that each task writes a single file instead of one per shard.
    buckets = BucketSpec("shard", get_task_count(blocks.sparkSession, shards))
    by_shard = (
        map_with_lookups(blocks, lookups, aggregate_block, _PAGES)
        .repartition(buckets.count, "shard")
        .groupBy("shard")
    )
    merged = stored(
        by_shard.applyInArrow(merge_shard, f"{_PAGES}, tally array<long>"), buckets
    )
    is_shard_page = F.col("block") == _OWN_PAGE
    shard_pages = merged.filter(is_shard_page).drop("block", "tally")
    reply_pages = merged.filter(~is_shard_page).drop("keys", "tally")
    return PagedTable(shard_pages, shards, width, reply_pages, merged.select("tally"))


def save_table(table: PagedTable, folder: StoragePath) -> None:
    """Write a table to a new folder."""
    write_table(table.pages, folder)
    (folder / _SHAPE_FILE).create_json(
        {"format": _FORMAT, "shards": table.shards, "width": table.width}
    )


def load_table(spark: SparkSession, folder: StoragePath) -> PagedTable:
    """Load a table written by `save_table`. Lookups on a loaded table also shuffle its pages."""
    metadata = (folder / _SHAPE_FILE).read_json()
    if metadata.pop("format", None) != _FORMAT:
        raise ValueError(
            f"{folder} was saved in another format and has to be made again"
        )
    return PagedTable(
        spark.read.schema(_PAGES).parquet(str(folder)).drop("block"), **metadata
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each row, passed as a single-row Arrow table."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from func(
                    pa.Table.from_batches([batch.slice(row, 1)])
                ).to_batches()

    return blocks.mapInArrow(map_batches, schema)


def map_with_lookups(
    blocks: DataFrame,
    lookups: Sequence[Lookup],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_blocks`, but `func` also receives the value columns of each lookup, aligned with its keys.

    Missing keys yield zeros. The `block` column must uniquely identify each block.
    """
    if not lookups:
        return map_blocks(blocks, func, schema)
    lookup_specs = [
        (key_func, table.shards, table.width) for table, key_func, _ in lookups
    ]

    def map_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        values = []
        for lookup_id, (key_func, shards, width) in enumerate(lookup_specs):
            # Replies omit the keys, so recompute the shard assignment to recover their order.
            inverse = _assign_shards(key_func(block), shards).places()
            pages = replies.filter(pc.equal(replies["lookup"], lookup_id)).sort_by(
                "shard"
            )["values"]
            lookup_values = (
                unpack_pages(pages) if len(pages) else [np.zeros(0, np.int64)] * width
            )
            values += [
                column.take(inverse).astype(np.int64) for column in lookup_values
            ]
        return func(block, *values)

    def get_replies(lookup_id: int, lookup: Lookup) -> DataFrame:
        replies = (
            lookup.table.replies
            if lookup.added
            else _lookup_values(blocks, lookup.table, lookup.keys_of)
        )
        return replies.withColumn("lookup", F.lit(lookup_id))

    all_replies = reduce(
        DataFrame.unionByName,
        (get_replies(*indexed_lookup) for indexed_lookup in enumerate(lookups)),
    )
    return (
        blocks.groupBy("block")
        .cogroup(all_replies.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _lookup_values(
    blocks: DataFrame, table: PagedTable, key_func: Callable[[pa.Table], Columns]
) -> DataFrame:
    shards = table.shards
    width = table.width
    replicas = table.copies
    pages = table.pages

    def build_requests(block: pa.Table) -> pa.Table:
        [replica] = _hash_partition([block["block"].to_numpy()], replicas).tolist()
        return _build_shard_messages(
            block, _assign_shards(key_func(block), shards), replica * shards
        )

    def build_replies(page: pa.Table, requests: pa.Table) -> pa.Table:
        requested_keys, offsets = (
            _decode_pages(requests["keys"])
            if requests.num_rows
            else ([], np.zeros(1, np.int64))
        )
        results = [np.zeros(offsets[-1], np.int32)] * width
        if requested_keys and page.num_rows:
            page_keys, (_, size) = _decode_pages(page["keys"])
            last_indices = last_occurrence_indices(
                [np.concatenate(pair) for pair in zip(page_keys, requested_keys)]
            )
            # Keys missing from the page point to a zero padded onto the end of its values.
            page_rows = np.full(len(last_indices), size, np.int32)
            page_rows[last_indices[:size].astype(np.int64)] = np.arange(
                size, dtype=np.int32
            )
            rows = page_rows.take(last_indices[size:])
            results = [
                np.pad(values, (0, 1)).take(rows)
                for values in unpack_pages(page["values"])
            ]
        return requests.select(["shard", "block"]).append_column(
            "values", pack_pages(results, offsets)
        )

    if replicas > 1:
        pages = pages.withColumn(
            "shard",
            F.explode(F.sequence("shard", F.lit(replicas * shards - 1), F.lit(shards))),
        )
    requests = map_blocks(
        blocks, build_requests, f"shard long, block long, keys {PAGE}"
    )
    cogrouped = pages.groupBy("shard").cogroup(requests.groupBy("shard"))
    return cogrouped.applyInArrow(
        build_replies, f"shard long, block long, values {PAGE}"
    )


class _ShardAssignment(NamedTuple):
    """A block's `short` keys, their `last_occurrence_indices`, distinct `rows` in shard order and unsorted `shards`."""

    short: Columns
    equals: np.ndarray
    rows: np.ndarray
    shards: np.ndarray

    def places(self) -> np.ndarray:
        return inverse_indices(self.rows, self.equals)


def _hash_partition(columns: Columns, count: int) -> np.ndarray:
    """Hash each row to a partition id below `count`."""
    return ((row_hash32(columns) >> 1) // math.ceil(2**31 / count)).view(np.int32)


def _assign_shards(keys: Columns, shards: int) -> _ShardAssignment:
    """Assign each distinct key a shard: its short key's hash partition plus its remainder, modulo `shards`."""
    short_keys = [*keys[:-1], keys[-1] // shards]
    shard_ids = _hash_partition(short_keys, shards) + (
        keys[-1] - short_keys[-1] * shards
    )
    shard_ids -= (shard_ids >= shards) * np.int32(shards)
    last_indices = last_occurrence_indices(keys)
    distinct_rows = representative_indices(last_indices)
    shard_ids = shard_ids.take(distinct_rows)
    return _ShardAssignment(
        short_keys,
        last_indices,
        distinct_rows.take(counting_argsort(shard_ids)),
        shard_ids,
    )


def _build_shard_messages(
    block: pa.Table,
    assignment: _ShardAssignment,
    first_shard: int = 0,
    values: Columns | None = None,
) -> pa.Table:
    """Build one row for each shard that receives at least one key."""
    sizes = np.bincount(assignment.shards)
    shard_ids = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[shard_ids])
    block_ids = np.full(len(shard_ids), block["block"][0].as_py())
    keys = pack_pages(
        [column.take(assignment.rows) for column in assignment.short], offsets
    )
    pages = pa.table(
        {"shard": first_shard + shard_ids, "block": block_ids, "keys": keys}
    )
    return (
        pages.append_column("values", pack_pages(values, offsets)) if values else pages
    )


def _sum_by_index(values: Columns, indices: np.ndarray, size: int) -> Columns:
    sums = np.zeros((len(values), size), np.int64)
    for total, column in zip(sums, values):
        # `np.add.at` is 20x slower unless both dtypes are the same object, which is not the case for unpickled arrays.
        np.add.at(total, indices, column.astype(np.int64, copy=False).view(total.dtype))
    return list(sums)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.int32 if values.max(initial=0) < 2**31 else np.int64, copy=False
    )


def _choose_byte_widths(values: np.ndarray) -> tuple[int, int]:
    """Choose the cheapest (low, high) byte widths. Each high part is charged one extra byte for its processing time."""
    bits = int(values.max(initial=0)).bit_length()
    costs = {}
    for low in _WIDTHS:
        if bits <= 8 * low:
            costs[low, 0] = low * len(values)
            break
        high = next(high for high in _WIDTHS if bits < 8 * (low + high))
        costs[low, high] = low * len(values) + (high + 1) * np.count_nonzero(
            values >= _top_bit(low)
        )
    return min(costs, key=costs.get)


def _top_bit(width: int) -> int:
    return 1 << 8 * width - 1


def _encode_pages(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each page as a header, all low parts, then the high parts of values whose low part has its top bit set.

    Low and high parts each have a fixed width, so they can be read and written in bulk instead of byte by byte. If a
    page's high width is zero, the top bit is part of the value rather than a continuation flag.
    """
    values = _downcast(values)
    low_width, high_width = _choose_byte_widths(values)
    headers = np.empty(len(offsets) - 1, _HEAD)
    low_parts = values.astype(f"<u{low_width}")
    headers["count"], headers["widths"] = np.diff(offsets), 16 * low_width + high_width
    segments = [(headers, np.arange(len(offsets))), (low_parts, offsets)]
    if high_width:
        is_large = values >= _top_bit(low_width)
        low_parts |= is_large.astype(low_parts.dtype) << 8 * low_width - 1
        large_rows = np.flatnonzero(is_large)
        segments.append(
            (
                (values.take(large_rows) >> 8 * low_width - 1).astype(
                    f"<u{high_width}"
                ),
                np.searchsorted(large_rows, offsets),
            )
        )
    encoded = [
        slice_bytes(segment.view(np.uint8), bounds * segment.itemsize)
        for segment, bounds in segments
    ]
    return pc.binary_join_element_wise(*encoded, pa.scalar(b"", pa.large_binary()))


def _decode_pages(pages: pa.ChunkedArray) -> tuple[Columns, np.ndarray]:
    """Decode pages and return the concatenated columns and the row offset of each page."""
    encoded = pc.list_flatten(pages).cast(pa.large_binary())
    data, bounds = _get_string_buffers(
        encoded.chunk(0) if encoded.num_chunks == 1 else encoded.combine_chunks()
    )
    headers = data[bounds[:-1, None] + np.arange(_HEAD.itemsize)].view(_HEAD).ravel()
    counts = headers["count"].astype(np.int64)
    widths = headers["widths"]
    body_starts = bounds[:-1] + _HEAD.itemsize
    segment_offsets = np.column_stack(
        [body_starts, body_starts + counts * (widths // 16), bounds[1:]]
    ).ravel()

    def read_segments(indices: np.ndarray, width: int) -> np.ndarray:
        if len(indices) == 1:
            return (
                data[segment_offsets[indices[0]] : segment_offsets[indices[0] + 1]]
                .copy()
                .view(f"<u{width}")
            )
        return _get_string_buffers(slice_bytes(data, segment_offsets).take(indices))[
            0
        ].view(f"<u{width}")

    def decode_width_group(indices: np.ndarray) -> np.ndarray:
        low_width, high_width = divmod(int(widths[indices[0]]), 16)
        low_parts = read_segments(3 * indices, low_width)
        values = low_parts.astype(
            np.int32 if max(low_width, high_width) <= 2 else np.int64
        )
        if high_width:
            high_parts = read_segments(3 * indices + 1, high_width).astype(values.dtype)
            values[np.flatnonzero(low_parts >= _top_bit(low_width))] += (
                high_parts - 1
            ) << 8 * low_width - 1
        return values

    def decode_column(indices: np.ndarray) -> np.ndarray:
        width_masks = [
            widths[indices] == width_code
            for width_code in np.flatnonzero(np.bincount(widths[indices]))
        ]
        decoded_groups = [decode_width_group(indices[mask]) for mask in width_masks]
        if len(width_masks) == 1:
            return decoded_groups[0]
        merged = np.empty(
            sum(map(len, decoded_groups)), np.result_type(*decoded_groups)
        )
        for mask, values in zip(width_masks, decoded_groups):
            merged[np.repeat(mask, counts[indices])] = values
        return merged

    indices_by_column = np.arange(len(encoded)).reshape(len(pages), -1).T
    return list(map(decode_column, indices_by_column)), lengths_to_offsets(
        counts[indices_by_column[0]]
    )


def _get_string_buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer, truncated after the last string, and the offsets of an array without nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets
