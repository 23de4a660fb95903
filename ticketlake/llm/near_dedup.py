"""Near-duplicate detection with MinHash LSH, odd sketches and an exact comparison of the shingle sets.

Documents that match on a band of MinHash samples share a bucket. Each document's samples are also hashed into a
parity bitmap, the odd sketch of Mitzenmacher, Pagh and Pham (2014). Equal samples cancel in the XOR of two sketches,
so its population count estimates high similarities from 64 bytes. Only pairs passing this filter are compared exactly.

No step materialises all pairs in a bucket, and identical sets are deduplicated up front. Each bucket member is first
compared only with the bucket's hub, which connects a group of near-duplicates in linear time. Members still in
different components are then compared in tiles of bounded size, so no candidate is missed. Each tile returns only a
spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    combined_hash,
    lengths_to_offsets,
    ranges,
    splitmix64,
    window_hashes,
)
from ticketlake.llm.staging import (
    Workspace,
    broadcast_if_small,
    select_id_and_text,
    salted_join,
    stored,
)
from ticketlake.llm.texts import split_words, split_text_batches
from ticketlake.operators.graphs import connected_components

SKETCH_BITS = 512

_SKETCH_WORDS = SKETCH_BITS // 64
_SLICE_BYTES = 2**20
_SHINGLE_BATCH_SIZE = 1024
_LINK_SCHEMA = "source long, target long"
_TILE_KEYS = ["bucket", "low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of `percent` or more.

    The default bands miss one pair in 19,000 at exactly 80% similarity, and one in 170 million at 85%. `margin` is
    the error tolerance of the sketch estimate, about five times its standard deviation.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_samples: int = 6
    margin: float = 0.15

    @property
    def max_sketch_distance(self) -> int:
        """The expected Hamming distance between two sketches whose similarity is `margin` below the threshold."""
        differing_samples = (
            2 * self.bands * self.band_samples * (1 - self.percent / 100 + self.margin)
        )
        return math.ceil(
            SKETCH_BITS / 2 * (1 - math.exp(-2 * differing_samples / SKETCH_BITS))
        )

    def reached(
        self, intersection_size: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        for batch in split_text_batches(
            pa.table({"text": texts}).to_batches(), _SLICE_BYTES
        ):
            words = split_words(pc.ascii_lower(batch["text"]))
            hashes = words.hashes()
            shingles = window_hashes(hashes, self.shingle_words)
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
                if end - start >= self.shingle_words:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    yield sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                else:
                    yield window_hashes(hashes[start:end], max(end - start, 1))


def find_near_duplicate_components(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 200,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest ID in the connected component) and `kept` per row.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    Rows with null or blank text, or a null ID, are never linked and always kept. Rows that share an ID are treated as
    one document with the links of all their texts. A tile holds about twice `tile_rows` texts.
    """
    texts = select_id_and_text(documents)
    signatures = stored(_compute_signatures(texts, config))
    with Workspace(documents.sparkSession) as workspace:
        valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        signature_aggs = [
            F.any_value(name).alias(name) for name in ("buckets", "sketch")
        ]
        distinct_sets = workspace.store(
            valid_signatures.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *signature_aggs
            )
        )
        exact_matches = valid_signatures.join(
            distinct_sets.select("digest", F.col("doc_id").alias("target")), "digest"
        )
        links = _link_similar_sets(
            distinct_sets, texts, config, tile_rows, workspace
        ).union(exact_matches.select("doc_id", "target"))
        components = connected_components(links).toDF("doc_id", "component")
    result_df = signatures.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component", "doc_id")
    )
    return result_df.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("component_id <=> doc_id").alias("kept"),
    )


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build a parity bitmap per row of 32-bit MinHash samples. Each sample, hashed with its position, flips one bit."""
    positions = np.arange(samples.shape[1], dtype=np.uint64) << 32
    bits = (splitmix64(samples + positions) % SKETCH_BITS).astype(np.int64)
    sketches = np.zeros((len(samples), _SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches, (np.arange(len(samples))[:, None], bits >> 6), 1 << (bits & 63)
    )
    return sketches


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, `digest`, LSH buckets (one per band) and odd `sketch` of each text's shingle set."""
    bands = config.bands
    band_samples = config.band_samples
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    multipliers = (
        splitmix64(np.arange(1, bands * band_samples + 1)).astype(np.uint32) | 1
    )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            shingle_sets = list(config.shingle_sets(batch["text"]))
            samples = np.full(
                (len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32
            )
            for min_hashes, shingles in zip(samples, shingle_sets):
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    odd_hashes = (
                        shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                        | 1
                    )
                    np.minimum(
                        min_hashes,
                        np.multiply.outer(multipliers, odd_hashes).min(axis=1),
                        out=min_hashes,
                    )
            band_columns = samples.astype(np.uint64).reshape(-1, band_samples).T
            buckets = combined_hash(
                [np.tile(np.arange(bands), len(shingle_sets)), *band_columns]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "buckets": list(buckets.view(np.int64).reshape(-1, bands)),
                    "sketch": list(build_odd_sketches(samples)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _within_sketch_distance(
    left_col: str, right_col: str, config: SimilarityConfig
) -> Column:
    differing_bits = (
        F.bit_count(F.col(left_col)[word].bitwiseXOR(F.col(right_col)[word]))
        for word in range(_SKETCH_WORDS)
    )
    return sum(differing_bits) <= config.max_sketch_distance


def _link_similar_sets(
    distinct_sets: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return links connecting every pair of distinct sets that share a bucket and meet the similarity threshold."""
    bucket_entries = distinct_sets.select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = workspace.store(
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = workspace.store(bucket_entries.join(bucket_sizes, "bucket"))
    collision_counts = members.groupBy("doc_id").agg(F.sum("size").alias("mates"))
    candidates = workspace.store(
        collision_counts.join(distinct_sets.select("doc_id", "sketch"), "doc_id")
    )
    sketches = candidates.select("doc_id", "sketch")
    texts = workspace.store(
        texts.join(
            broadcast_if_small(candidates.select("doc_id"), candidates.count()),
            "doc_id",
            "left_semi",
        )
    )

    # Use the member with the most collisions across all bands as the hub, as it is most likely to match the others.
    hub = F.min_by("doc_id", F.struct(-F.col("mates"), "doc_id")).alias("hub")
    hubs = workspace.store(
        members.join(candidates, "doc_id").groupBy("bucket").agg(hub)
    )
    hub_pairs = workspace.store(
        members.join(hubs, "bucket")
        .filter("doc_id != hub")
        .select("bucket", "doc_id", "hub")
    )
    components = connected_components(
        _find_hub_links(hub_pairs, sketches, texts, config, workspace)
    ).toDF("doc_id", "component")

    labelled_members = hub_pairs.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    tiles = workspace.store(
        _assign_tiles(labelled_members.drop("hub"), tile_rows, workspace).join(
            sketches, "doc_id"
        )
    )
    same_tile = [F.col(f"own.{name}") == F.col(f"other.{name}") for name in _TILE_KEYS]
    different_component = F.col("own.component") != F.col("other.component")
    is_candidate = [
        *same_tile,
        different_component,
        _within_sketch_distance("own.sketch", "other.sketch", config),
    ]
    tile_candidates = (
        tiles.alias("own")
        .join(tiles.alias("other"), is_candidate, "left_semi")
        .join(texts, "doc_id")
    )
    tile_links = tile_candidates.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _find_spanning_links(tile, config), _LINK_SCHEMA
    )
    return workspace.store(tile_links).union(components)


def _find_hub_links(
    hub_pairs: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the links between bucket members and their hubs, verified by exact Jaccard similarity."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                config.reached(
                    len(np.intersect1d(doc_shingles, hub_shingles, assume_unique=True)),
                    len(doc_shingles) + len(hub_shingles),
                )
                and len(doc_shingles) > 0
                for doc_shingles, hub_shingles in zip(
                    config.shingle_sets(batch["text"]),
                    config.shingle_sets(batch["hub_text"]),
                )
            ]
            yield pa.record_batch(
                {"source": batch["doc_id"], "target": batch["hub"]}
            ).filter(is_match)

    pairs = hub_pairs.select("doc_id", "hub").distinct()
    pairs = salted_join(
        pairs, sketches.toDF("hub", "hub_sketch"), "hub", "doc_id"
    ).join(sketches, "doc_id")
    candidate_pairs = workspace.store(
        pairs.filter(_within_sketch_distance("sketch", "hub_sketch", config)).select(
            "doc_id", "hub"
        )
    )
    text_pairs = salted_join(
        candidate_pairs, texts.toDF("hub", "hub_text"), "hub", "doc_id"
    ).join(texts, "doc_id")
    return text_pairs.mapInArrow(verify_pairs, _LINK_SCHEMA)


def _assign_tiles(
    members: DataFrame, tile_rows: int, workspace: Workspace
) -> DataFrame:
    """Assign each bucket's members to tiles (`low`, `high`) so that any two from different components share a tile.

    Members are hash-partitioned into chunks, with those of the bucket's largest component numbered last. A tile is a
    pair of chunks. Pairs within the largest component are skipped, as their members are already connected.
    """
    largest = F.max(F.struct("count", "component")).alias("largest")
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    mixed_buckets = workspace.store(
        buckets.agg(F.sum("count").alias("size"), largest).filter(
            "size > largest.count"
        )
    )
    n_other_chunks = F.ceil((F.col("size") - F.col("largest.count")) / tile_rows)
    n_largest_chunks = F.ceil(F.col("largest.count") / tile_rows)
    doc_hash = F.xxhash64("doc_id")
    in_largest = F.col("component") == F.col("largest.component")
    is_small = F.col("size") <= 2 * tile_rows
    chunk = (
        F.when(is_small, 0)
        .when(in_largest, n_other_chunks + F.pmod(doc_hash, n_largest_chunks))
        .otherwise(F.pmod(doc_hash, n_other_chunks))
    )
    n_partner_chunks = (
        F.when(is_small, 1)
        .when(in_largest, n_other_chunks)
        .otherwise(n_other_chunks + n_largest_chunks)
    )
    chunk_pairs = members.join(mixed_buckets, "bucket").select(
        *members.columns,
        chunk.alias("chunk"),
        F.explode(F.sequence(F.lit(0), n_partner_chunks - 1)).alias("partner"),
    )
    low = F.least("chunk", "partner")
    high = F.greatest("chunk", "partner")
    return chunk_pairs.select(*members.columns, low.alias("low"), high.alias("high"))


def _find_spanning_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest for the tile: one verified link for each merge of two components."""
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, _SKETCH_WORDS)
    )
    shingle_sets = list(config.shingle_sets(tile["text"]))
    sizes = np.array(list(map(len, shingle_sets)))
    offsets = lengths_to_offsets(sizes)
    codes = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    shingle_mask = np.zeros(len(codes), np.int32)
    links = []
    for row in np.flatnonzero(sizes):
        candidates = row + np.flatnonzero(
            (components[row:] != components[row]) & (sizes[row:] > 0)
        )
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
        candidates = candidates[distances <= config.max_sketch_distance]
        if len(candidates) == 0:
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        shingle_mask[row_codes] = 1
        intersection_sizes = np.add.reduceat(
            shingle_mask[codes[ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates])[:-1],
        )
        shingle_mask[row_codes] = 0
        for matched_row in candidates[
            config.reached(intersection_sizes, sizes[row] + sizes[candidates])
        ]:
            if components[matched_row] != components[row]:
                components[components == components[matched_row]] = components[row]
                links.append((row, matched_row))
    source, target = doc_ids[np.array(links, np.int64).reshape(-1, 2).T]
    return pa.table({"source": source, "target": target})
