"""Tests for FM-index matching statistics and substring deduplication, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    split_on_whitespace,
)
from ticketlake.llm.fm_index import FMIndex
from ticketlake.llm.queries import documents_without_repeats
from ticketlake.llm.queries_sql import DOCUMENTS_WITHOUT_REPEATS
from ticketlake.llm.substrings import remove_repeated_windows
from ticketlake.session import map_in_parallel


def passages_with_owners(max_symbol: int):
    passage_strategy = st.lists(st.integers(0, max_symbol), max_size=20)
    return st.lists(
        st.tuples(passage_strategy, st.integers(0, 5)), min_size=1, max_size=8
    )


def as_arrays(passages):
    symbols = [symbol for passage, _ in passages for symbol in passage]
    columns = (
        symbols,
        [len(passage) for passage, _ in passages],
        [doc_id for _, doc_id in passages],
    )
    return [np.array(column, np.int64) for column in columns]


@settings(deadline=None, max_examples=200)
@given(passages_with_owners(2), passages_with_owners(4))
def test_matching_statistics_match_brute_force(indexed_passages, query_passages):
    expected = []
    for passage, doc_id in indexed_passages + query_passages:
        earlier_passages = [
            bytes(candidate)
            for candidate, candidate_doc_id in indexed_passages
            if candidate_doc_id < doc_id
        ]
        for start in range(len(passage)):
            substrings = (
                bytes(passage[start : end + 1]) for end in range(start, len(passage))
            )
            expected.append(
                sum(
                    any(substring in candidate for candidate in earlier_passages)
                    for substring in substrings
                )
            )
    assert (
        FMIndex(*as_arrays(indexed_passages))
        .matching_statistics(*as_arrays(indexed_passages + query_passages))
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    "shard_words", [300, 10**6], ids=["crowded anchors", "one shard"]
)
def test_repeated_window_removal_matches_brute_force(spark, shard_words):
    rng, window_size = random.Random(3), 7
    rows = [
        (rng.randrange(-40, 200), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS * 2, 300),
        *rows[:5],
        (None, rows[0][1]),
        (None, "a " * 30),
    ]

    def get_windows(words: list[str]) -> list[tuple[str, ...]]:
        return list(zip(*(words[start:] for start in range(window_size))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(get_windows(split_on_whitespace(text)), doc_id)
    expected = Counter()
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            start
            for start, window in enumerate(get_windows(words))
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            *(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1

    result = remove_repeated_windows(
        make_documents_df(spark, rows), window_size, 3, shard_words
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, *split_on_whitespace(row.text))
            for row in result
        )
        == expected
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "x é y z"), (2, " Title\n\nx  é\ty\nThe  end\né y z\n")]
    result = (
        remove_repeated_windows(make_documents_df(spark, rows), window=3)
        .filter("doc_id = 2")
        .first()
    )
    assert (result.text, list(map(tuple, result.removed))) == (
        " Title\n\nThe  end\n",
        [(1, 4), (6, 9)],
    )


def test_corpus_deduplication_matches_reference_sql(spark, corpus_dirs):
    def check_corpus(corpus_dir: str) -> None:
        assert_matches_sql(
            documents_without_repeats(spark, corpus_dir),
            corpus_dir,
            DOCUMENTS_WITHOUT_REPEATS,
        )

    map_in_parallel(spark, check_corpus, corpus_dirs)
