"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import to_row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    read_rows,
)
from ticketlake.llm.near_dedup import (
    SKETCH_BITS,
    SimilarityConfig,
    find_near_duplicate_components,
    build_odd_sketches,
)
from ticketlake.llm.queries import near_duplicate_groups
from ticketlake.session import map_in_parallel


def brute_force_components(
    rows: list[tuple[int | None, str | None]], width: int
) -> Counter:
    def hash_shingles(words: list[str]) -> set[int]:
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {hash(tuple(words[start : start + width])) for start in starts}

    shingle_sets = [
        (doc_id, hash_shingles(split_lowercase_words(text))) for doc_id, text in rows
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        sizes = sorted([len(left_set), len(right_set)])
        if 5 * sizes[0] >= 4 * sizes[1] and 9 * len(left_set & right_set) >= 4 * sum(
            sizes
        ):
            min_label, max_label = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def test_odd_sketches_estimate_fraction_of_matching_samples():
    rng = np.random.default_rng(0)
    samples = rng.integers(0, 2**32, (2, 500, 240), np.uint32)
    samples[1, :, :192] = samples[0, :, :192]
    distances = np.bitwise_count(
        (build_odd_sketches(samples[0]) ^ build_odd_sketches(samples[1])).view(
            np.uint64
        )
    ).sum(axis=1)
    estimates = 1 + SKETCH_BITS / (4 * 240) * np.log(1 - 2 * distances / SKETCH_BITS)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.02
    assert distances.max() <= SimilarityConfig().max_sketch_distance


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 5), (5, 200)])
def test_components_match_brute_force_near_similarity_threshold(
    spark, width, tile_rows
):
    rng = random.Random(width)
    variants = [generate_text(0, 30 * width).split()]
    for i in range(120):
        words = list(rng.choice(variants[:6]))
        for position in rng.sample(range(len(words)), rng.randrange(2, 6)):
            words[position] = f"edit{i}"
        variants.append(words)
    texts = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS * 2,
        "a b c d e",
        "A b c d e f",
        "a b c d e f g h",
    ]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    rows += [rows[0], (rows[1][0], "one"), (None, texts[0]), (None, None)]
    result_df = find_near_duplicate_components(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=width), tile_rows
    )
    expected = brute_force_components(rows, width)
    assert 30 < sum(not is_canonical for *_, is_canonical in expected) < 110
    assert to_row_multiset(result_df) == expected


def test_corpus_groups_match_brute_force(spark, corpus_dirs):
    results = map_in_parallel(
        spark,
        lambda corpus_dir: to_row_multiset(near_duplicate_groups(spark, corpus_dir)),
        corpus_dirs,
    )
    assert results == [
        brute_force_components(read_rows(corpus_dir, "documents", "doc_id", "text"), 2)
        for corpus_dir in corpus_dirs
    ]
