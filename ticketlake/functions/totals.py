"""Sum aggregations that return 0 instead of null for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_of(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_where(condition: Column, count_column: str) -> Column:
    """Sum `count_column` over rows matching the condition, the equivalent of `count_if` for pre-aggregated rows."""
    return sum_of(F.when(condition, F.col(count_column)))
