"""Data quality checks for the landing zone, where all values are still strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import is_blank, is_missing, matching_condition_names
from ticketlake.functions.times import parse_timestamp
from ticketlake.functions.totals import sum_where
from ticketlake.schemas import REQUEST_COLUMNS


def rule_violations() -> Column:
    """Return the comma-separated names of the validation rules a landed row fails; empty for a valid row."""
    created_at = parse_timestamp("request_created_at")
    updated_at = parse_timestamp("last_updated_at")
    return matching_condition_names(
        {
            "missing_id": is_missing("request_id"),
            "missing_status": is_missing("current_status"),
            "bad_created_at": created_at.isNull(),
            "bad_updated_at": updated_at.isNull(),
            "updated_before_created": updated_at < created_at,
        }
    )


def profile_columns(landed: DataFrame) -> DataFrame:
    """Profile each request column per export date: null, blank, padded and distinct counts, and maximum length.

    Rows are aggregated by value first, so each distinct value is evaluated only once.
    """
    value_counts_df = (
        landed.unpivot("export_date", list(REQUEST_COLUMNS), "column_name", "value")
        .groupBy("export_date", "column_name", "value")
        .count()
    )
    value = F.col("value")
    return value_counts_df.groupBy("export_date", "column_name").agg(
        F.sum("count").alias("total_rows"),
        sum_where(value.isNull(), "count").alias("null_rows"),
        sum_where(is_blank(value), "count").alias("blank_rows"),
        sum_where(~is_blank(value) & (F.trim(value) != value), "count").alias(
            "padded_rows"
        ),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )
