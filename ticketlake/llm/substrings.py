"""Substring deduplication: remove long word sequences found in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so shards are partitioned by content.
A window's anchor (minimizer) is the minimum hash of its n-grams of `anchor_words` words. Consecutive windows with the
same anchor form a passage. Identical windows share an anchor and therefore a shard. Each shard indexes its passages
and queries that index with them; matching statistics of at least one window identify the words to remove.

Three steps limit skew without losing matches. Passages whose anchor occurs in only one document are filtered out.
Duplicate passages are indexed once. Hot anchors with too many distinct passages, such as boilerplate shared by a third
of all documents, are repartitioned in a second pass that uses the hash of each full window as its anchor.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.totals import sum_of
from ticketlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    window_hashes,
)
from ticketlake.llm.fm_index import FMIndex
from ticketlake.llm.staging import Workspace, select_id_and_text, stored
from ticketlake.llm.texts import split_words, split_text_batches

_SLICE_BYTES = 2 * 2**20

# Composite key: the hash distinguishes texts that share a document id, and passages within a document.
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 50,
    anchor_words: int = 10,
    shard_words: int = 400_000,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly; windows are matched against the original input. Each
    output row has `doc_id`, `n_words`, `n_removed`, the `removed` word ranges (`start`, exclusive `end`) and the
    remaining `text` with its formatting preserved. Null text is treated as empty. Repeats within a document or
    between rows with the same id are kept. Rows with a null id are returned but excluded from matching.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    with Workspace(documents.sparkSession) as workspace:
        repeats = _find_repeated_ranges(
            texts.filter("doc_id IS NOT NULL"),
            window,
            min(anchor_words, window),
            shard_words,
            workspace,
        )
        removal_ranges = stored(
            repeats.groupBy(*_TEXT_KEY_COLUMNS).agg(
                F.collect_set(F.struct("start", "end")).alias("cuts")
            )
        )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    return texts.join(removal_ranges, _TEXT_KEY_COLUMNS, "left").mapInArrow(
        _remove_ranges, schema
    )


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    shard_words: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the exact word ranges to remove as `doc_id`, `text_hash`, `start` and `end`. Ranges may overlap."""
    passages = workspace.store(_extract_passages(texts, window, anchor_words))
    shared_anchors = passages.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    candidates = workspace.store(
        passages.join(
            workspace.store(shared_anchors.filter("shared")), "anchor", "left_semi"
        )
    )
    workspace.release(passages)
    first_occurrence = F.min(F.struct(*_TEXT_KEY_COLUMNS, "start", "length")).alias(
        "first"
    )
    distinct_passages = workspace.store(
        candidates.groupBy("anchor", "digest").agg(
            first_occurrence, F.max("doc_id").alias("last_id")
        )
    )

    anchor_skew = distinct_passages.groupBy("anchor").agg(
        (F.sum("first.length") > shard_words // 4).alias("crowded")
    )
    hot_anchors = workspace.store(
        anchor_skew.filter(F.col("crowded") & F.lit(anchor_words < window))
    )
    passage_texts = workspace.store(
        _attach_passage_text(
            distinct_passages.join(hot_anchors, "anchor", "left"), texts
        )
    )

    [total_words] = distinct_passages.agg(sum_of("first.length")).first()
    shard = F.pmod(
        F.xxhash64("anchor"), F.lit(max(1, math.ceil(total_words / shard_words)))
    )
    by_shard = (
        passage_texts.filter("crowded IS NULL")
        .withColumn("shard", shard)
        .groupBy("shard")
    )
    schema = "doc_id long, text_hash long, start long, end long"
    matches = workspace.store(
        by_shard.applyInArrow(lambda table: _search_shard(table, window), schema)
    )
    if not hot_anchors.isEmpty():
        doc_ids = F.explode(F.array_distinct(F.array("first_id", "last_id")))
        hot_passages = (
            passage_texts.filter("crowded")
            .select(doc_ids, "digest", "text")
            .toDF(*_TEXT_KEY_COLUMNS, "text")
        )
        matches = matches.unionByName(
            _find_repeated_ranges(hot_passages, window, window, shard_words, workspace)
        )

    # A passage has the same matches in every document after the first, so reuse the last document's results.
    representative_id = F.when(
        F.col("doc_id") == F.col("first.doc_id"), F.col("doc_id")
    ).otherwise(F.col("last_id"))
    occurrences = candidates.join(distinct_passages, ["anchor", "digest"]).withColumn(
        "searcher", representative_id
    )
    matched_passages = occurrences.join(
        matches.toDF("searcher", "digest", "from", "to"), ["searcher", "digest"]
    )
    start = F.col("start")
    return matched_passages.select(
        *_TEXT_KEY_COLUMNS,
        (start + F.col("from")).alias("start"),
        (start + F.col("to")).alias("end"),
    )


def _extract_passages(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return the `start`, `length`, `anchor` and `digest` of each passage. All windows in a passage overlap."""
    ngrams_per_window = window - anchor_words + 1

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            hashes, window_counts = words.hashes(), np.maximum(
                words.counts - window + 1, 0
            )
            rows, positions = parent_indices(window_counts), ranges(
                words.offsets[:-1], window_counts
            )
            anchors = _sliding_minimum(
                window_hashes(hashes, anchor_words), ngrams_per_window
            )[positions]
            # An anchor spans more than `ngrams_per_window` consecutive windows only in periodic text.
            run_positions = ranges(
                0, np.diff(run_starts(rows, anchors), append=len(rows))
            )
            first_windows = np.flatnonzero(run_positions % ngrams_per_window == 0)
            rows, starts, lengths = (
                rows[first_windows],
                positions[first_windows],
                np.diff(first_windows, append=len(rows)) + window - 1,
            )
            bounds = zip(starts.tolist(), (starts + lengths).tolist())
            digests = np.array(
                [xxhash.xxh3_64_intdigest(hashes[start:end]) for start, end in bounds],
                np.uint64,
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _TEXT_KEY_COLUMNS},
                    "start": starts - words.offsets[rows],
                    "length": lengths,
                    "anchor": anchors[first_windows].view(np.int64),
                    "digest": digests.view(np.int64),
                }
            )

    return texts.mapInArrow(
        extract_from_batches,
        "doc_id long, text_hash long, start long, length long, anchor long, digest long",
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _attach_passage_text(distinct_passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the `text` of each distinct passage from the first document that contains it."""
    passthrough_columns = ["anchor", "digest", "last_id", "crowded"]

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words, spans = split_words(batch["text"]), batch["wanted"].flatten()
            rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
            lengths = spans.field("length").to_numpy()
            text = words.joined(
                ranges(words.offsets[rows] + spans.field("start").to_numpy(), lengths),
                lengths,
            )
            fields = {name: spans.field(name) for name in passthrough_columns}
            yield pa.record_batch(
                {**fields, "first_id": batch["doc_id"].take(rows), "text": text}
            )

    passages = F.collect_list(F.struct("start", "length", *passthrough_columns)).alias(
        "wanted"
    )
    passages_by_text = (
        distinct_passages.select("first.*", *passthrough_columns)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(passages)
    )
    schema = "anchor long, digest long, last_id long, crowded boolean, first_id long, text string"
    return texts.join(passages_by_text, _TEXT_KEY_COLUMNS).mapInArrow(
        extract_text, schema
    )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Index each passage under its first document id, then find its repeated range for the first and last documents."""
    words = split_words(passages["text"].combine_chunks())
    symbols = words.values().dictionary_encode().indices.to_numpy()
    first_ids = passages["first_id"].to_numpy()
    last_ids = passages["last_id"].to_numpy()
    owner_ids, owner_ranks = np.unique(first_ids, return_inverse=True)
    index = FMIndex(symbols, words.counts, owner_ranks)

    duplicated_rows = np.flatnonzero(last_ids > first_ids)
    rows = np.append(np.arange(len(first_ids)), duplicated_rows)
    doc_ids = np.append(first_ids, last_ids[duplicated_rows])
    lengths = words.counts[rows]
    query_symbols = symbols[ranges(words.offsets[rows], lengths)]
    match_lengths = index.matching_statistics(
        query_symbols, lengths, np.searchsorted(owner_ids, doc_ids)
    )

    # Within a passage, matches of at least `window` words overlap and their ends never decrease, so they form one range.
    match_starts = np.flatnonzero(match_lengths >= window)
    query_indices = parent_indices(lengths)[match_starts]
    first_matches = run_starts(query_indices)
    last_matches = first_matches + np.diff(first_matches, append=len(match_starts)) - 1
    query_indices = query_indices[first_matches]
    query_offsets = lengths_to_offsets(lengths)[query_indices]
    return pa.table(
        {
            "doc_id": doc_ids[query_indices],
            "text_hash": passages["digest"].take(rows[query_indices]),
            "start": match_starts[first_matches] - query_offsets,
            "end": match_starts[last_matches]
            + match_lengths[match_starts[last_matches]]
            - query_offsets,
        }
    )


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        texts, removal_ranges = batch["text"].cast(pa.binary()).to_pylist(), list(
            map(_merge_ranges, batch["cuts"].to_pylist())
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        for row, row_ranges in enumerate(removal_ranges):
            if row_ranges:
                # Remove each word together with its trailing whitespace.
                starts = (
                    words.edges[2 * words.offsets[row] : 2 * words.offsets[row + 1] : 2]
                    - text_starts[row]
                )
                bounds = [
                    0,
                    *np.append(starts, len(texts[row]))[np.ravel(row_ranges)],
                    None,
                ]
                texts[row] = b"".join(
                    texts[row][start:end]
                    for start, end in zip(bounds[::2], bounds[1::2])
                )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in row_ranges)
                    for row_ranges in removal_ranges
                ],
                "removed": pa.array(removal_ranges, _RANGES_TYPE),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _merge_ranges(cuts: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in cuts or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
