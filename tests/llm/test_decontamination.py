"""Test WAND retrieval against exhaustive scoring, and leak detection against a naive n-gram search."""

import re

import numpy as np
import pytest

from tests.comparison import to_row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_rows,
    make_df,
)
from ticketlake.llm.decontamination import find_leaks, parse_benchmark_items
from ticketlake.llm.queries import benchmark_contamination
from ticketlake.llm.wand import InvertedIndex
from ticketlake.session import map_in_parallel

# A synthetic benchmark item.
QUESTION = "Which river flows through the old town of Vell before it reaches the salt marshes in the north?"
ANSWER = "The Ammer"


def make_items_df(spark, rows):
    return make_df(spark, rows, item_id="int64", question="string", answer="string")


@pytest.mark.parametrize("block_size", [1, 3, 64])
def test_wand_returns_exactly_the_items_that_reach_the_threshold(block_size):
    rng = np.random.default_rng(block_size)
    weights = (
        rng.random((60, 300)) ** 3
        * 0.7
        * (rng.random((60, 300)) < 1 / np.arange(1, 61)[:, None])
    )
    queries = rng.integers(-1, 60, (400, 12))
    queries[0] = -1
    hits = InvertedIndex(*np.nonzero(weights), weights[weights > 0], block_size).search(
        queries
    )
    scores = np.array(
        [weights[sorted(set(query) - {-1})].sum(axis=0) for query in queries]
    )
    assert len(hits) > 100
    assert sorted(hit[:2] for hit in hits) == list(zip(*np.nonzero(scores >= 1)))
    assert [score for *_, score in hits] == pytest.approx(
        [scores[query, item] for query, item, _ in hits]
    )


def test_flags_verbatim_and_edited_copies_but_not_shared_vocabulary(spark):
    edited_question = QUESTION.replace("Vell", "Tarn")
    documents = [
        (
            1,
            f"{generate_text(1, 50)} {QUESTION.upper()}\n{ANSWER} {generate_text(2, 50)}",
        ),
        (2, f"Q: {edited_question} A: “{ANSWER}”"),
        (3, f"{edited_question} Nobody knows."),
        (4, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (None, QUESTION),
        *((5, text) for text in EDGE_CASE_TEXTS),
    ]
    unrelated_items = [
        (item_id, generate_text(item_id, 30), None) for item_id in range(10, 30)
    ]
    items_df = make_items_df(
        spark,
        [
            (7, QUESTION, ANSWER),
            (7, QUESTION, ANSWER),
            (8, "one", None),
            (None,) * 3,
            *unrelated_items,
        ],
    )
    leaks_df = find_leaks(make_documents_df(spark, documents + documents[:1]), items_df)
    assert to_row_multiset(
        leaks_df, "doc_id", "item_id", "verbatim", "question_overlap", "answer_overlap"
    ) == {
        (1, 7, True, 1.0, 1.0): 2,
        (2, 7, False, 17 / 18, 1.0): 1,
        (None, 7, True, 1.0, 0.0): 1,
    }


def test_finds_ngram_match_at_every_offset_and_in_every_index(spark):
    items = [generate_text(seed, 60) for seed in range(6)]
    documents = [
        (
            start,
            " ".join(
                ["filler"] * start
                + items[start % 6].split()[start : start + 13]
                + ["filler"] * (start % 3)
            ),
        )
        for start in range(47)
    ]
    truncated_docs = [
        (100 + start, text.replace("filler", "").rsplit(maxsplit=1)[0])
        for start, text in documents
    ]
    items_df = make_items_df(
        spark, [(item_id, text, None) for item_id, text in enumerate(items)]
    )
    leaks_df = find_leaks(
        make_documents_df(spark, documents + truncated_docs),
        items_df,
        max_index_words=130,
    )
    assert sorted(to_row_multiset(leaks_df, "doc_id", "item_id")) == [
        (start, start % 6) for start in range(47)
    ]


def test_parses_last_sentence_of_item_as_answer(spark):
    benchmark_df = make_df(
        spark,
        [(1, "So. Why?\nThus."), (2, "Alone. "), (3, None)],
        item_id="int64",
        text="string",
    )
    expected = [(1, "So. Why?\n", "Thus."), (2, "Alone. ", None), (3, None, None)]
    assert sorted(to_row_multiset(parse_benchmark_items(benchmark_df))) == expected


def test_contamination_matches_naive_ngram_search(spark, corpus_dirs):
    def extract_ngrams(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(13))))

    results = map_in_parallel(
        spark,
        lambda corpus_dir: benchmark_contamination(spark, corpus_dir).collect(),
        corpus_dirs,
    )
    for corpus_dir, rows in zip(corpus_dirs, results):
        items = [text for [text] in read_rows(corpus_dir, "benchmark", "text")]
        benchmark_ngrams = set().union(*map(extract_ngrams, items))
        short_items = [
            text for text in items if 5 <= len(re.findall(r"[^\W_]+", text or "")) < 13
        ]
        documents = read_rows(corpus_dir, "documents", "doc_id", "text")
        expected = [
            (
                doc_id,
                text in short_items or bool(extract_ngrams(text) & benchmark_ngrams),
            )
            for doc_id, text in documents
        ]
        assert sorted(row[:2] for row in rows) == sorted(expected)
