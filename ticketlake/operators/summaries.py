"""Business aggregations for the gold layer. Each computes exact counts from the current silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.joins import null_safe_join
from ticketlake.schemas import COMPLETED, FAILED, PENDING

LOCATION_GROUP = ("location", "current_status")
CUBE_DIMENSIONS = ("department", "location", "current_status")


def requests_by_status(current: DataFrame) -> DataFrame:
    """Count rows, distinct requests and distinct departments per status."""
    return current.groupBy("current_status").agg(
        F.count("*").alias("total_requests"),
        F.count_distinct("request_id").alias("unique_requests"),
        F.count_distinct("department").alias("departments_affected"),
    )


def requests_by_department(current: DataFrame) -> DataFrame:
    """Count rows and distinct order types per department and status."""
    return current.groupBy("department", "current_status").agg(
        F.count("*").alias("total_requests"),
        F.count_distinct("order_type").alias("order_types_count"),
    )


def requests_by_location(current: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows, distinct departments and distinct order types per location and status.

    For pre-aggregated input, `weight` names the column that holds the row counts.
    """
    return current.groupBy(*LOCATION_GROUP).agg(
        (F.sum(weight) if weight else F.count("*")).alias("total_requests"),
        F.count_distinct("department").alias("departments_count"),
        F.count_distinct("order_type").alias("order_types_count"),
    )


def owner_workload(current: DataFrame) -> DataFrame:
    """Count total, pending, completed and failed rows per owner and department."""
    status_counts = (
        F.count_if(F.col("current_status") == status).alias(
            f"{status.lower()}_requests"
        )
        for status in (PENDING, COMPLETED, FAILED)
    )
    by_owner = current.groupBy("owner_name", "owner_email", "department")
    return by_owner.agg(F.count("*").alias("total_requests"), *status_counts)


def build_requests_cube(current: DataFrame) -> DataFrame:
    """Count rows, distinct requests and distinct owners for every grouping set of department, location and status.

    `level` is a bitmask of the rolled-up dimensions: 4 for department, 2 for location and 1 for status. Nearly every
    request has one current row, so distinct requests are computed as total rows minus duplicates, and only the few
    duplicated IDs are exploded across the eight levels.
    """
    group_cols = ["level", *CUBE_DIMENSIONS]

    def count_by_grouping_set(df: DataFrame, column: str) -> DataFrame:
        base_counts = df.groupBy(*CUBE_DIMENSIONS, column).count()
        dim_bits = zip(CUBE_DIMENSIONS, (4, 2, 1))
        return (
            base_counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(7))))
            .withColumns(
                {
                    name: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name))
                    for name, bit in dim_bits
                }
            )
            .groupBy(*group_cols, column)
            .agg(F.sum("count").alias("count"))
        )

    totals = (
        count_by_grouping_set(current, "owner_email")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("total_requests"),
            F.count("owner_email").alias("owners"),
        )
    )
    duplicate_ids = (
        current.groupBy("request_id")
        .count()
        .filter(F.col("count") > 1)
        .select("request_id")
    )
    duplicate_counts = (
        count_by_grouping_set(
            null_safe_join(current, duplicate_ids, ["request_id"], "left_semi"),
            "request_id",
        )
        .groupBy(*group_cols)
        .agg(F.sum(F.col("count") - 1).alias("surplus"))
    )
    unique_requests = F.col("total_requests") - F.coalesce("surplus", F.lit(0))
    return null_safe_join(totals, duplicate_counts, group_cols, "left").select(
        *group_cols,
        "total_requests",
        unique_requests.alias("unique_requests"),
        "owners",
    )
