"""Sketch-based approximate aggregations. Each scans bronze once and shuffles only fixed-size summaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of, month_start, week_start
from ticketlake.operators.cleaning import clean_column, get_timestamped_updates
from ticketlake.quality.bronze import ingest_lag

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
HEAVY_HITTER_COLUMNS = ("request_id", "requested_by_name", "owner_email")

_TASKS_PER_MERGE = 256


def build_daily_activity_sketches(bronze: DataFrame) -> DataFrame:
    """Build an exact `updates` count and a HyperLogLog sketch of updated `requests` per day and department."""
    # Hash IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("request_id"), HLL_PRECISION)
    return (
        get_timestamped_updates(bronze, "department")
        .groupBy(day_of("last_updated_at").alias("day"), "department")
        .agg(F.count("*").alias("updates"), sketch.alias("requests"))
    )


def active_requests(daily_sketches: DataFrame) -> DataFrame:
    """Roll up update counts and approximate distinct request counts per department by day, week and month.

    Reads only the output of `build_daily_activity_sketches`.
    """
    periods = F.create_map(
        F.lit("day"),
        F.col("day"),
        F.lit("week"),
        week_start("day"),
        F.lit("month"),
        month_start("day"),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "department")
        .agg(
            F.sum("updates").alias("updates"),
            F.hll_sketch_estimate(F.hll_union_agg("requests")).alias("active_requests"),
        )
    )


def estimate_weekly_lag_quantiles(
    bronze: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p90 and p99 ingest lag per ingest week, along with the exact row count and maximum lag."""
    estimates = F.percentile_approx(
        "lag", list(LAG_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        bronze.filter(F.col("last_updated_at").isNotNull())
        .select(
            week_start("_ingested_at").alias("week_start"), ingest_lag().alias("lag")
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("total_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def find_heavy_hitters(
    bronze: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find requests, requesters and owners that appear in at least `min_share` of rows, using a frequent-items sketch.

    The sketch never undercounts and overcounts by less than `max_error` of all rows, so there are no false negatives
    and no value with a share below `min_share - max_error` is reported. Sketches are merged in two stages to avoid a
    single-task bottleneck.
    """
    max_items_tracked = math.ceil(3 / max_error)
    k = math.ceil(1 / (min_share - max_error))
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        bronze.select(*map(clean_column, HEAVY_HITTER_COLUMNS))
        .unpivot([], list(HEAVY_HITTER_COLUMNS), "column_name", "value")
        .groupBy("column_name", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("table_rows"),
        )
        .select(
            "column_name",
            F.inline(top_k).alias("column_value", "estimated_rows"),
            "table_rows",
        )
        .filter(
            F.col("column_value").isNotNull()
            & (F.col("estimated_rows") / F.col("table_rows") >= min_share)
        )
    )
