"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.joins import null_safe_join


def compute_exact_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: float,
) -> DataFrame:
    """Compute the `count`, `mean` and each named quantile of a non-null column per group.

    Uses the nearest-rank method: quantile q of n sorted values is the value at rank ceil(q * n). A histogram locates
    the bucket containing each rank, and only the distinct values in those buckets are sorted.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(value_col) / bucket_width))
    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .withColumns(
            {
                "count": F.sum("_rows").over(group_window),
                "mean": F.sum("_sum").over(group_window)
                / F.sum("_rows").over(group_window),
                "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
                - F.col("_rows"),
            }
        )
    )
    target_buckets = histogram.filter(
        F.array_contains(F.array(*map(_contains_quantile, quantiles.values())), True)
    ).drop("_rows")
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        null_safe_join(bucketed, target_buckets, [*keys, "_bucket"])
        .groupBy(*target_buckets.columns, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .groupBy(*keys)
        .agg(
            F.max("count").alias("count"),
            F.max("mean").alias("mean"),
            *(
                F.max(F.when(_contains_quantile(share), F.col(value_col))).alias(name)
                for name, share in quantiles.items()
            ),
        )
    )


def _contains_quantile(share: Fraction) -> Column:
    """Return whether the rank of quantile `share` falls in the interval (`_before`, `_before` + `_rows`]."""
    scaled_rank = F.col("count") * share.numerator
    lower_bound = F.col("_before")
    upper_bound = F.col("_before") + F.col("_rows")
    return (lower_bound * share.denominator < scaled_rank) & (
        scaled_rank <= upper_bound * share.denominator
    )
