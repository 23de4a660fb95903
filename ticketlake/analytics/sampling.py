"""Deterministic stratified sampling of current requests for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.cleaning import get_current_requests
from ticketlake.operators.joins import null_safe_join

_GROUP_COLUMNS = ("department", "current_status")


def sample_requests(silver: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` requests per department and status, and add each group's row count as `population`.

    Requests with the lowest seeded hash of their ID are selected, so the sample is independent of partitioning and
    row order. Each task shuffles only its local top `size` rows per group.
    """
    window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(
        F.xxhash64(F.lit(seed), "request_id"), "request_id"
    )
    ranked = get_current_requests(silver, *_GROUP_COLUMNS, "latest_comment").withColumn(
        "sample_no", F.row_number().over(window)
    )
    populations = (
        get_current_requests(silver, *_GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.count("*").alias("population"))
    )
    return null_safe_join(
        ranked.filter(F.col("sample_no") <= size), populations, _GROUP_COLUMNS
    ).select(*_GROUP_COLUMNS, "sample_no", "population", "request_id", "latest_comment")
