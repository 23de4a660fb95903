"""Data quality checks for the gold tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.functions.totals import sum_of


def audit_gold(tables: Mapping[str, DataFrame], refreshed_at: datetime) -> DataFrame:
    """Return each table's group count, total requests, largest group size and number of stale rows from other runs."""
    audit_dfs = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("group_rows"),
            sum_of("total_requests").alias("total_requests"),
            F.coalesce(F.max("total_requests"), F.lit(0)).alias("largest_group"),
            F.count_if(
                ~F.col("_updated_at").eqNullSafe(time_literal(refreshed_at))
            ).alias("stale_rows"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, audit_dfs)
