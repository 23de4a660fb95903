"""Test the Katz backoff model against a dictionary-based reference implementation of the textbook definition."""

import math
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    generate_text,
    read_rows,
)
from ticketlake.llm import katz, paged
from ticketlake.llm.katz import (
    COUNT_UNITS,
    good_turing_discounts,
    score_documents,
    train_katz_model,
)
from ticketlake.llm.queries import language_model_scores
from ticketlake.session import map_in_parallel

BEGIN, END = " begin", " end"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int = 3):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for *context, word in self.ngrams(text):
                for start in range(order):
                    self.following[tuple(context[start:])][word] += 1
        self.discounts = []
        for length in range(order):
            counts = (
                count
                for key, words in self.following.items()
                if len(key) == length
                for count in words.values()
            )
            self.discounts.append(
                good_turing_discounts(Counter(counts), 5) / COUNT_UNITS
            )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def ngrams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [BEGIN] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def seen(self, context: tuple[str, ...]) -> dict[str, float]:
        counts = self.following.get(context, Counter())
        discounted = {
            word: count - self.discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, context: tuple[str, ...]) -> float:
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context: tuple[str, ...], word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )


def test_discounts_match_good_turing_and_reserve_singleton_mass():
    frequencies = {1: 1000, 2: 300, 3: 140, 4: 80}
    discounts = good_turing_discounts(frequencies, 3) / COUNT_UNITS
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.32) / (1 - 0.32), abs=1e-4)
    assert sum(
        discounts[count] * frequencies[count] for count in frequencies
    ) == pytest.approx(1000, abs=0.1)
    assert not good_turing_discounts({2: 7}, 3).any()


def test_reference_model_distributions_sum_to_one():
    model = ReferenceKatzModel(
        [generate_text(seed, 60, 150) for seed in range(12)] + ["always this"] * 9
    )
    words = [*model.following[()], "unknown"]
    for context in [*model.following, ("unknown", "w1"), ("w1", "unknown")]:
        assert sum(model.probability(context, word) for word in words) == pytest.approx(
            1, abs=1e-9
        )


@pytest.mark.parametrize("order", [1, 4])
def test_saved_model_matches_reference_across_blocks_and_shards(
    spark, monkeypatch, tmp_path, order
):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(paged, "KEYS_PER_SHARD", 1000)
    train_texts = (
        [generate_text(seed, 100, 300) for seed in range(40)]
        + EDGE_CASE_TEXTS
        + ["always this"] * 9
    )
    eval_texts = (
        [generate_text(seed, 100, 600) for seed in range(35, 140)]
        + EDGE_CASE_TEXTS
        + ["always that", "ALWAYS this"]
    )
    rows = [*enumerate(eval_texts), (0, eval_texts[0]), (0, "w1 w2"), (None, "w2 w1")]
    model = train_katz_model(
        make_documents_df(spark, list(enumerate(train_texts))), order
    )
    reference_model = ReferenceKatzModel(train_texts, order)
    katz.save_katz_model(model, f"{tmp_path}/model")
    loaded_model = katz.load_katz_model(spark, f"{tmp_path}/model")
    scores = (
        score_documents(make_documents_df(spark, rows), loaded_model)
        .select("doc_id", "score")
        .collect()
    )
    expected = [
        (doc_id, round(reference_model.score(text), 7)) for doc_id, text in rows
    ]
    assert Counter((doc_id, round(score, 7)) for doc_id, score in scores) == Counter(
        expected
    )


def test_corpus_is_scored_by_model_fit_on_training_split(spark, corpus_dirs):
    results = map_in_parallel(
        spark,
        lambda corpus_dir: language_model_scores(spark, corpus_dir).collect(),
        corpus_dirs,
    )
    for corpus_dir, rows in zip(corpus_dirs, results):
        texts_by_id = dict(read_rows(corpus_dir, "documents", "doc_id", "text"))
        held_out_ids = {
            doc_id for doc_id in texts_by_id if crc32(str(doc_id).encode()) % 7 == 2
        }
        reference_model = ReferenceKatzModel(
            [text for doc_id, text in texts_by_id.items() if doc_id not in held_out_ids]
        )
        unigram_counts = reference_model.following[()]
        total_tokens = unigram_counts.total()
        assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
        for row in rows:
            token_counts = [
                unigram_counts[token]
                for token in [*split_lowercase_words(texts_by_id[row.doc_id]), END]
            ]
            assert row[1:5] == (
                row.doc_id in held_out_ids,
                len(token_counts),
                sum(map(bool, token_counts)),
                total_tokens,
            )
            baseline_score = sum(
                math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
                for count in token_counts
            )
            assert row[5:] == pytest.approx(
                (baseline_score, reference_model.score(texts_by_id[row.doc_id])),
                rel=1e-9,
            )
