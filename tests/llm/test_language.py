"""Tests for language identification: held-out accuracy, calibration, sparsity and edge cases."""

import random
from zlib import crc32

import numpy as np
import pytest

from tests.comparison import to_row_multiset
from tests.llm.corpus import make_documents_df, read_rows, make_df
from ticketlake.llm.language import FtrlConfig, identify_languages, train_language_model
from ticketlake.llm.queries import document_languages
from ticketlake.session import map_in_parallel

# Two synthetic languages whose short texts are often ambiguous.
LETTERS = {"aa": "aaabbcde ", "ee": "abcddeee "}


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        ("".join(rng.choices(LETTERS[lang], k=6)), lang)
        for lang in rng.choices(list(LETTERS), k=count)
    ]


def train_model(spark, rows, **options):
    return train_language_model(
        make_df(spark, rows, text="string", lang="string"), **options
    )


def test_scores_are_calibrated_on_ambiguous_texts(spark):
    model = train_model(spark, generate_labelled_texts(1, 6000))
    holdout = generate_labelled_texts(2, 3000)
    rows = identify_languages(
        make_documents_df(spark, [(i, text) for i, (text, _) in enumerate(holdout)]),
        model,
    ).collect()
    accuracy = np.mean([row.lang_pred == holdout[row.doc_id][1] for row in rows])
    assert 0.75 < accuracy < 0.95 and model.temperature != 1
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.04)


def test_l1_penalty_prunes_features(spark):
    dense_model, sparse_model = (
        train_model(
            spark,
            generate_labelled_texts(1, 300),
            optimiser=FtrlConfig(l1=l1, epochs=1),
        )
        for l1 in (0, 1)
    )
    assert 1 < sparse_model.weights.shape[1] < dense_model.weights.shape[1] / 5


def test_language_is_undetermined_for_text_without_letters_or_empty_model(spark):
    documents_df = make_documents_df(
        spark, [(1, "AAA"), (1, "AAA"), (None, "ЖЖ"), (2, None), (3, "12 ² _")]
    )
    model = train_model(
        spark, [("aaa", "aa"), ("жжж", "zh"), ("eee", None), (None, "xx"), ("1", "yy")]
    )
    assert to_row_multiset(
        identify_languages(documents_df, model), "doc_id", "lang_pred"
    ) == {
        (1, "aa"): 2,
        (None, "zh"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
    }
    assert to_row_multiset(
        identify_languages(documents_df, train_model(spark, [])), "lang_pred", "score"
    ) == {("und", 0.0): 5}


def test_identifies_language_of_held_out_documents(spark, corpus_dirs):
    results = map_in_parallel(
        spark,
        lambda corpus_dir: document_languages(spark, corpus_dir).collect(),
        corpus_dirs,
    )
    for corpus_dir, rows in zip(corpus_dirs, results):
        documents = {
            doc_id: fields
            for doc_id, *fields in read_rows(
                corpus_dir, "documents", "doc_id", "text", "lang"
            )
        }
        assert sorted(row.doc_id for row in rows) == sorted(documents)
        is_correct = []
        for row in rows:
            text, lang = documents[row.doc_id]
            assert (
                row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
                and 0 <= row.score <= 1
            )
            assert (row.lang_pred != "und") == any(map(str.isalpha, text or ""))
            if row.held_out and lang and row.lang_pred != "und":
                is_correct.append(row.lang_pred == lang)
        assert sum(is_correct) >= 0.98 * len(is_correct)
