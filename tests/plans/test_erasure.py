"""Tests that erased requests are deleted from every table and never re-ingested."""

from collections import Counter
from unittest.mock import patch

from tests.comparison import assert_matches_sql, to_row_multiset
from tests.rows import (
    NEW_ID,
    OLD_ID,
    bronze,
    day,
    write_landing_file,
    landed,
    stopped_at,
    update,
)
from ticketlake.plans import queries, queries_sql
from ticketlake.plans.consistency import validate_consistency
from ticketlake.plans.erasure import (
    _find_folders_with_ids,
    erase_deleted,
    erased_requests_table,
)
from ticketlake.plans.history import list_open_folders
from ticketlake.plans.maintenance import unused_folders
from ticketlake.plans.medallion import run_medallion
from ticketlake.plans.quarantine import quarantine_table
from ticketlake.sandbox import FIRST_RUN, SECOND_RUN, THIRD_RUN
from ticketlake.sources.tables import Table
from ticketlake.streaming.silver import merge_into_silver
from ticketlake.streaming.updates import deduplicate_updates


def ids_in(table) -> Counter:
    return Counter(row.request_id for row in table.read().collect())


def test_erasure_deletes_request_history_and_blocks_reingestion(lake):
    write_landing_file(
        lake,
        update(OLD_ID, "pending", day(1)),
        update(NEW_ID, "pending", day(1)),
        update(None, "pending", day(1)),
    )
    run_medallion(lake, FIRST_RUN, incremental=True)
    write_landing_file(lake, update(f" {NEW_ID} ", "completed", day(2)))
    run_medallion(lake, SECOND_RUN, incremental=True)
    unaffected_folders = list_open_folders(lake.silver(), ["ids0"])

    replaced_paths = erase_deleted(
        lake, landed(lake.spark, update(f"{OLD_ID} ", None, None)), SECOND_RUN
    )
    assert (ids_in(lake.bronze()), ids_in(lake.silver())) == (
        {OLD_ID: 1, None: 1},
        {OLD_ID: 1},
    )
    assert ids_in(lake.table("silver", "newest_merged")) == {OLD_ID: 1}
    assert list_open_folders(lake.silver(), ["ids0"]) == unaffected_folders
    assert replaced_paths and all(
        path.startswith(tuple(unused_folders(lake))) for path in replaced_paths
    )
    validate_consistency(lake)

    write_landing_file(
        lake, update(NEW_ID, "failed", day(3)), update(NEW_ID.lower(), "failed", day(3))
    )
    assert run_medallion(lake, THIRD_RUN, incremental=True).bronze.total_records == 3
    expected_ids = {OLD_ID: 1, NEW_ID.lower(): 1}
    assert (
        ids_in(merge_into_silver(lake, lake.landing))
        == ids_in(deduplicate_updates(lake, lake.landing))
        == expected_ids
    )


def test_rerun_completes_interrupted_erasure(lake):
    write_landing_file(
        lake, update("kept", "pending", day(1)), update("", "pending", day(1))
    )
    run_medallion(lake, FIRST_RUN)
    write_landing_file(lake, update(" ", "pending", "no time"))
    run_medallion(lake, FIRST_RUN, screen=True)
    source_df = landed(lake.spark, update("kept", None, None), update(None, None, None))
    with stopped_at("requests_scd"):
        erase_deleted(lake, source_df, SECOND_RUN)
    assert erase_deleted(lake, source_df, SECOND_RUN)
    assert erase_deleted(lake, source_df, THIRD_RUN) == []
    tables = (
        erased_requests_table(lake),
        lake.bronze(),
        lake.silver(),
        quarantine_table(lake),
    )
    assert list(map(ids_in, tables)) == [{"": 1}, {"kept": 1}, {"kept": 1}, {}]


def test_erased_rows_are_purged_from_sandbox_data_files(
    spark, lake, data_dir, monkeypatch
):
    monkeypatch.setattr(queries, "sandbox", lambda _: lake)
    erased_ids = to_row_multiset(
        queries.medallion_erase_deleted(spark, data_dir).filter("erased"), "request_id"
    )
    table_paths = [str(table.path) for table in (lake.bronze(), lake.silver())]
    stored_df = spark.read.schema("request_id string").parquet(
        *table_paths, recursiveFileLookup=True
    )
    stored_ids = to_row_multiset(stored_df.selectExpr("trim(request_id)"))
    assert erased_ids and stored_ids and stored_ids.keys().isdisjoint(erased_ids)


def test_per_request_counts_scan_each_row_once_on_edge_case_data(
    spark, odd_dir, capsys
):
    counts_df = queries.medallion_erase_deleted(spark, odd_dir)
    counts_df.explain()
    # Expected scans: three extracts, the erased IDs, silver, and the old and new bronze folders.
    assert capsys.readouterr().out.count("FileScan") == 7
    assert_matches_sql(counts_df, odd_dir, queries_sql.MEDALLION_ERASE_DELETED)


def test_single_folder_scan_short_circuits_on_first_erased_row(lake, tmp_path):
    df = landed(
        lake.spark,
        *(update(request_id, None, None) for request_id in (None, " gone", " gone")),
    )
    df.write.parquet(str(tmp_path / "rows"))
    table = lake.bronze()
    table.adopt(str(tmp_path / "rows"), df.schema)
    assert _find_folders_with_ids(table, lake.spark.sql("SELECT 'GONE'")) == []
    # Deliberately corrupt file. Spark reads the smallest file last, so the scan would fail if it got this far.
    (tmp_path / "rows" / "smallest.parquet").write_text("not Parquet")
    assert (
        _find_folders_with_ids(table, lake.spark.sql("SELECT 'gone'")) == table.folders
    )


def test_finds_distinct_deleted_ids_with_single_shuffle(lake, capsys):
    bronze_ids = (
        None,
        None,
        "",
        " ",
        "gone",
        " gone",
        "gone",
        "Kept",
        "kept\t",
        "kept",
        "kept",
    )
    lake.bronze().append(
        bronze(
            lake.spark, *(update(request_id, None, None) for request_id in bronze_ids)
        )
    )
    source_df = landed(
        lake.spark,
        *(
            update(request_id, None, None)
            for request_id in (None, "kept ", "kept ", "new")
        ),
    )
    with patch.object(
        Table, "append", autospec=True, side_effect=Table.append
    ) as append_spy:
        erase_deleted(lake, source_df, FIRST_RUN)
    assert ids_in(erased_requests_table(lake)) == {
        "": 1,
        "gone": 1,
        "Kept": 1,
        "kept\t": 1,
    }
    assert ids_in(lake.bronze()) == {None: 2, "kept": 2}
    _, deleted_ids_df = append_spy.call_args.args
    deleted_ids_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
