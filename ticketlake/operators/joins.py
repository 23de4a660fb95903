"""Join helper for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the key columns of `df`. For inner and left joins.

    Pass the potentially skewed side first. Adaptive query execution splits a hot key only when both sides come
    directly from a shuffle and no downstream step depends on the join's partitioning. A null-safe join partitions
    by its own derived expressions, so this holds even next to an aggregation on the same key.
    """
    lookup_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in lookup_aliases.items()
    ]
    return df.join(
        lookup.withColumnsRenamed(lookup_aliases), join_conditions, how
    ).drop(*lookup_aliases.values())
