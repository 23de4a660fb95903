"""Test streaming exact deduplication: duplicate groups, state across restarts, and byte-level match verification."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.llm.corpus import assert_matches_sql, make_documents_df
from ticketlake.llm import exact_dedup
from ticketlake.llm.exact_dedup import deduplicate_files, drop_exact_duplicates
from ticketlake.llm.queries import exact_duplicate_groups
from ticketlake.llm.queries_sql import EXACT_DUPLICATE_GROUPS


def write_landing_file(landing_dir, name, texts_by_id):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": list(texts_by_id), "text": list(texts_by_id.values())}),
        landing_dir / f"{name}.parquet",
    )


def test_state_survives_restarts_and_hash_collisions_do_not_merge_texts(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landed [1] 100%"
    state_dir = tmp_path / "state"

    def run_dedup():
        groups_df = deduplicate_files(
            spark,
            str(landing_dir),
            str(state_dir),
            digest=lambda text: F.length(text).cast("string"),
        )
        return sorted(
            to_row_multiset(
                groups_df, "doc_id", "keep_id", "group_size", "kept"
            ).elements()
        )

    write_landing_file(landing_dir, "first", {5: "ab", 6: "cd", 7: "a b"})
    assert run_dedup() == [(5, 7, 2, False), (6, 6, 1, True), (7, 7, 2, True)]

    write_landing_file(landing_dir, "second", {1: "a\nb", 2: "cd", 3: "ef", 4: "new"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(exact_dedup, "write_table", None)
        run_dedup()
    assert run_dedup() == [
        (1, 1, 3, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 1, 3, False),
        (6, 2, 2, False),
        (7, 1, 3, False),
    ]
    assert (
        "RocksDBStateStoreProvider" in (state_dir / "checkpoint/offsets/1").read_text()
    )


def test_drop_exact_duplicates_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (3, " "),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [(1, "a"), (1, "b"), (None, "c"), (3, " ")], 1
    )


def test_duplicate_groups_match_reference_sql(spark, corpus_dirs):
    for corpus_dir in corpus_dirs:
        assert_matches_sql(
            exact_duplicate_groups(spark, corpus_dir),
            corpus_dir,
            EXACT_DUPLICATE_GROUPS,
        )
