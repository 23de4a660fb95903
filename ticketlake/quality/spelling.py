"""Detection of spelling variants that cleaning does not normalize, which split groups in gold aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.scd2 import IS_CURRENT

GROUPED_COLUMNS = (
    "order_type",
    "current_status",
    "owner_name",
    "location",
    "department",
)


def find_spelling_variants(silver: DataFrame) -> DataFrame:
    """Find each `spelling` in the current rows that differs from a more frequent one only in case or whitespace.

    Rows are aggregated by spelling first, so each distinct value is normalized only once.
    """
    normalized = F.lower(F.trim(F.regexp_replace("spelling", r"[\t\n\r\p{Z}]+", " ")))
    most_frequent = F.max(F.struct("current_rows", "spelling")).over(
        Window.partitionBy("column_name", normalized)
    )
    return (
        silver.filter(F.col(IS_CURRENT))
        .unpivot([], list(GROUPED_COLUMNS), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("current_rows"))
        .withColumns(
            {
                "usual_spelling": most_frequent["spelling"],
                "usual_rows": most_frequent["current_rows"],
            }
        )
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )
