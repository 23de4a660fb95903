"""Tests for atomic table commits, schema evolution on append and catalog registration."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.rows import stopped_at
from ticketlake.plans.maintenance import unused_folders
from ticketlake.plans.setup import set_up
from ticketlake.sources.compaction import compact, get_file_sizes
from ticketlake.sources.partitions import (
    IDS_PER_RANGE,
    id_range,
    collect_partition_labels,
    overwrite_id_ranges,
)
from ticketlake.sources.tables import ConcurrentWriteError, Table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def numbers(lake) -> Table:
    table = lake.table("gold", "numbers")
    table.append(lake.spark.range(0, 4, numPartitions=2), "same")
    table.append(lake.spark.range(2, 6, numPartitions=2), "same")
    return table


def test_table_can_be_overwritten_with_its_own_rows(lake, numbers):
    original_df = numbers.read()
    numbers.overwrite(original_df.filter("id > 3"), marks={"done": 1})
    reopened_table = lake.table("gold", "numbers")
    assert ids(reopened_table.read()) == ids(lake.spark.table(numbers.name)) == [4, 5]
    assert reopened_table.marks == {"done": 1}
    assert original_df.count() == 8


def test_failed_write_leaves_table_unchanged(lake, numbers):
    with pytest.raises(Exception, match="broken row"):
        numbers.overwrite(
            lake.spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "broken row").isNull()
            )
        )
    assert (
        lake.table("gold", "numbers").read().count()
        == lake.spark.table(numbers.name).count()
        == 8
    )


def test_rejects_concurrent_write(lake, numbers):
    lake.table("gold", "numbers").overwrite(lake.spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        numbers.append(lake.spark.range(5))
    assert ids(lake.spark.table(numbers.name)) == [0]


def test_append_allows_new_columns_but_rejects_type_changes(lake, numbers):
    old_files = set(numbers.read().inputFiles())
    numbers.append(lake.spark.range(9, 10).select(F.lit("nine").alias("word"), "id"))
    assert to_row_multiset(lake.spark.table(numbers.name).filter("id > 4")) == Counter(
        [(5, None), (9, "nine")]
    )
    assert old_files < set(numbers.read().inputFiles())
    with pytest.raises(TypeError):
        numbers.append(lake.spark.range(1).select(F.lit("text").alias("id")))


def test_compaction_reduces_file_count_and_preserves_duplicates(lake, numbers):
    old_folders = [folder.path for folder in numbers.folders]
    compact(numbers)
    assert ids(lake.spark.table(numbers.name)) == [0, 1, 2, 2, 3, 3, 4, 5]
    assert len(get_file_sizes(numbers, numbers.folders)) == 1
    (numbers.path / "notes").make_folder()
    assert unused_folders(lake) == sorted(old_folders)
    version = numbers.version
    compact(numbers)
    assert numbers.version == version


def test_compaction_leaves_table_unchanged_on_failure_or_data_mismatch(
    lake, numbers, monkeypatch
):
    with stopped_at("numbers"):
        compact(numbers)
    monkeypatch.setattr(
        numbers, "stage", lambda df, part: Table.stage(numbers, df.replace(5, 6), part)
    )
    with pytest.raises(RuntimeError, match="do not hold the rows"):
        compact(numbers)
    assert lake.table("gold", "numbers").folders == numbers.folders


def test_overwrites_only_specified_id_ranges_even_without_replacement_rows(lake):
    def make_ids_df(*request_ids):
        return lake.spark.createDataFrame(
            [(request_id,) for request_id in request_ids], "request_id string"
        )

    table = lake.table("gold", "requests")
    range_1_id = f"REQ{IDS_PER_RANGE:010d}"
    range_2_id = f"req{2 * IDS_PER_RANGE}\t"
    initial_df = make_ids_df("REQ0000000001", "", None, range_1_id, range_2_id)
    overwrite_id_ranges(
        table, initial_df, collect_partition_labels(initial_df, id_range())
    )
    overwrite_id_ranges(
        table,
        make_ids_df("a"),
        collect_partition_labels(make_ids_df("a", range_2_id), id_range()),
    )
    assert to_row_multiset(lake.spark.table(table.name)) == Counter(
        [("a",), (range_1_id,)]
    )


def test_does_not_drop_managed_table_with_same_name(lake):
    table = lake.table("gold", "taken")
    lake.spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="is taken"):
        table.overwrite(lake.spark.range(1).select(F.lit("text").alias("word")))
    assert ids(lake.spark.table(table.name)) == [0, 1, 2]


def test_setup_restores_missing_catalog_entry(lake, numbers):
    lake.spark.sql(f"DROP TABLE {numbers.name}")
    set_up(lake)
    assert lake.spark.table(numbers.name).count() == 8
