"""Deduplication operators that keep one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SORT_KEY = "_sort_key"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the top row per key by descending `order_by`, breaking ties on the remaining columns from left to right.

    Nulls sort last. The ordering is total, so the result is deterministic across task retries.
    """
    return first_per_key(
        df,
        keys,
        [F.desc_nulls_last(name) for name in _get_ordering_columns(df, keys, order_by)],
    )


def build_sort_key(key: str) -> Column:
    """Build a non-null string sort key. It starts with the key's hash because IDs share a prefix and sort slowly."""
    key_str = F.col(key).cast("string")
    return F.concat_ws(
        ":", F.hex(F.hash(key_str).cast("long").bitwiseAND(0xFFFFFFFF)), key_str
    )


def latest_by_sort_key(
    df: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like `latest_per_key`, adding a `SORT_KEY` column that can be joined on without another shuffle."""
    key_window = Window.partitionBy(SORT_KEY).orderBy(
        *map(F.desc_nulls_last, _get_ordering_columns(df, [key], order_by))
    )
    return _keep_first_row(df.withColumn(SORT_KEY, build_sort_key(key)), key_window)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. Null keys are treated as equal.

    Spark also applies the limit before the shuffle, so each task emits one row per key regardless of skew.
    """
    # IDs share a common prefix, so sorting by their hash first is much faster.
    return _keep_first_row(
        df, Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )


def deduplicate_new_keys(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Keep one row for each key that is not in `existing_keys`, whose columns define the key.

    Existing keys are unioned in and always rank first, so one shuffle removes both duplicates and existing keys.
    """
    candidates = df.unionByName(
        existing_keys.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    return (
        latest_per_key(candidates, existing_keys.columns, ["_known"])
        .filter(F.col("_known").isNull())
        .drop("_known")
    )


def _keep_first_row(df: DataFrame, window: WindowSpec) -> DataFrame:
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def _get_ordering_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
