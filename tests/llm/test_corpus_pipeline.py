"""Test that each pipeline stage drops exactly the documents it is meant to filter out."""

import corpus_pipeline
from tests.llm.corpus import generate_text, make_df, write_corpus
from ticketlake.llm.queries import read_table
from ticketlake.llm.staging import stored


def test_each_stage_filters_previous_stage_output(spark, tmp_path):
    valid_texts = [generate_text(seed, 200) for seed in range(6)] + [
        generate_text(6, 5000)
    ]
    benchmark_item = generate_text(99, 30)
    invalid_texts = [
        None,
        "",
        "1 2 3",
        valid_texts[0].replace(" ", "", 1),
        f"{valid_texts[1]} more",
        f"{generate_text(7, 90)} {benchmark_item}",
    ]
    corpus_dir = write_corpus(
        tmp_path, valid_texts + invalid_texts, [benchmark_item, None]
    )
    source_df = read_table(spark, corpus_dir, "documents")
    docs_df = source_df.union(source_df.filter("doc_id = 2")).union(
        source_df.filter("doc_id = 3").replace(3, None)
    )

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 2, 3, 4, 5, 6, 10, 11, 12],
        "exact_dedup": [0, 1, 2, 3, 4, 5, 6, 11, 12],
        "near_dedup": [0, 1, 2, 3, 4, 5, 6, 12],
        "decontamination": [0, 1, 2, 3, 4, 5, 6],
    }
    pieces = corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    assert (
        sorted(row.doc_id for row in pieces if row.piece == 0)
        == doc_ids_by_stage["decontamination"]
    )
    assert all(row.offset + len(row.token_ids) // 4 <= 2048 for row in pieces)


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    rows = [(1, "a", None), (2, "1", None), (3, None, None)]
    docs_df = make_df(spark, rows, doc_id="int64", text="string", lang="string")
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs_df, ""
        ).collect()
    ] == [1]


def test_empty_corpus_produces_empty_output(spark, corpus_dirs):
    assert corpus_pipeline.run_pipeline(spark, corpus_dirs[-1]).isEmpty()
