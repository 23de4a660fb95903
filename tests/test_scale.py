"""Test query plan and write properties that matter at cluster scale but do not show up in small query results."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.rows import day
from ticketlake.analytics import queries as analytics
from ticketlake.functions.times import time_literal
from ticketlake.operators import summaries
from ticketlake.operators.cleaning import silver_rows
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.latest import latest_by_sort_key
from ticketlake.operators.scd2 import apply_changes, find_changes, to_current_versions
from ticketlake.plans.export import filter_changed_since
from ticketlake.plans.silver import STATUS_HISTORY
from ticketlake.quality import queries as quality
from ticketlake.sandbox import FIRST_RUN
from ticketlake.session import changed_settings
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.scratch import materialize

REPORTS = [
    query
    for module in (quality, analytics)
    for query in vars(module).values()
    if getattr(query, "__module__", None) == module.__name__
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("query", REPORTS)
def test_report_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, odd_dir, plan_of, query
):
    with changed_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Cartesian|NestedLoop|BroadcastExchange|Python",
            plan_of(query(spark, odd_dir)),
        )


def test_find_changes_and_apply_changes_each_use_two_shuffles(spark, odd_dir, plan_of):
    bronze, history = (
        read_dataset(spark, odd_dir, name) for name in ("raw_requests", "requests_scd")
    )
    latest = latest_by_sort_key(silver_rows(bronze, FIRST_RUN), "request_id")
    with changed_settings(spark, NO_BROADCAST_CONF):
        changes = find_changes(
            history.filter("is_current"), latest, STATUS_HISTORY, FIRST_RUN
        )
        find_plan = plan_of(changes)
        apply_plan = plan_of(
            apply_changes(history, materialize(changes), STATUS_HISTORY)
        )
    assert (find_plan.count("Exchange"), apply_plan.count("Exchange")) == (2, 2)
    assert (
        len(re.findall(r"FileScan parquet \[request_id#\d+,orderType", find_plan)) == 1
    )
    assert re.search(
        r"FileScan parquet \[request_id#\d+,current_status#\d+,is_current#\d+\]",
        find_plan,
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", find_plan
    )


def test_merge_uses_skew_join_for_key_with_many_current_versions(spark, plan_of):
    row_id = F.col("id")
    df = spark.range(200_000, numPartitions=8).select(
        F.when(row_id % 2 == 0, 0).otherwise(row_id).alias("request_id"),
        F.lit("old").alias("current_status"),
        time_literal(day(1)).alias("last_updated_at"),
        F.xxhash64(row_id).alias("payload"),
    )
    history = to_current_versions(df, STATUS_HISTORY)
    incoming = df.limit(2).withColumn("current_status", F.lit("new"))
    changes = materialize(find_changes(history, incoming, STATUS_HISTORY, FIRST_RUN))
    with changed_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        merged = apply_changes(history, changes, STATUS_HISTORY).agg(
            F.count_if("is_current"), F.max("payload")
        )
        assert merged.collect()[0][0] == 100_001
    assert "skew=true" in plan_of(merged)


def test_gold_pushes_down_is_current_filter_and_prunes_columns(spark, odd_dir, plan_of):
    current = read_dataset(spark, odd_dir, "requests_scd").filter("is_current")
    plan = plan_of(summaries.requests_by_department(current), "formatted")
    assert "EqualTo(is_current,true)" in plan
    assert (
        "struct<order_type:string,current_status:string,department:string,is_current:boolean>"
        in plan
    )


def test_watermark_filter_is_pushed_down_to_source_scan(spark, odd_dir, plan_of):
    changed = filter_changed_since(
        read_dataset(spark, odd_dir, "request_tracking"), day(1)
    )
    assert "GreaterThan(last_updated_at,2025-08-01 00:00:00)" in plan_of(
        changed, "formatted"
    )


def test_join_to_own_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    row_id = F.col("id")
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.when(row_id % 2 == 0, 0).otherwise(row_id)
    )
    with changed_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined = null_safe_join(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum(row_id * F.col("count"))
        )
        joined.collect()
    assert "skew=true" in plan_of(joined)


def test_append_writes_rows_exactly_once_when_tasks_fail_and_retry(lake):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost for the test")

    table = lake.table("gold", "numbers")
    table.append(
        lake.spark.range(50_000, numPartitions=2).mapInArrow(
            fail_on_first_attempt, "id long"
        )
    )
    assert tuple(table.read().agg(F.count("*"), F.count_distinct("id")).first()) == (
        50_000,
        50_000,
    )
