"""Skew-aware window operations over the time-ordered rows of each key.

A window partitioned only by key would sort all updates of a hot key in a single task, so rows are counted per key
first. Regular keys use that plain window, at the cost of one shuffle. Hot keys are split into hourly time slices, and
more finely where rows are dense. The window is applied within each slice, and only the slice boundaries go through a
window over the whole key. Both paths return the same rows. Keys and timestamps must not be null.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketlake.functions.times import SECONDS_PER_HOUR, period_number, whole_seconds
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.latest import latest_per_key
from ticketlake.sources.scratch import materialize

HOT_KEY_SETTING = "spark.ticketlake.hotKeyRows"
HOT_KEY_ROWS = 50_000
MAX_LISTED_KEYS = 1000
MAX_QUANTILES = 10_000

Transform = Callable[[DataFrame], DataFrame]


def with_previous(
    rows: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row, or null for its first row.

    Rows must be unique by key and timestamp.
    """
    prev_row = F.lag(F.struct(*columns))

    def apply_by_key(df: DataFrame) -> DataFrame:
        hashed, key_window = _window_by_hashed_key(df, key)
        return hashed.select(
            *rows.columns, prev_row.over(key_window.orderBy(time_col)).alias("previous")
        )

    def apply_by_slice(df: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy("_slice", key).orderBy(time_col)
        is_interior = F.col("previous").isNotNull() & F.col("_next_time").isNotNull()
        # Set `_slice` to null on each slice's first and last row so that they share a partition in the second window.
        return (
            df.withColumns(
                {
                    "previous": prev_row.over(slice_window),
                    "_next_time": F.lead(time_col).over(slice_window),
                }
            )
            .withColumn("_slice", F.when(is_interior, F.col("_slice")))
            .select(
                *rows.columns,
                F.coalesce("previous", prev_row.over(slice_window)).alias("previous"),
            )
        )

    return _split_hot_keys(rows, key, time_col, apply_by_key, apply_by_slice)


def as_of_join(
    rows: DataFrame, states: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add `state`, a struct of the key's latest row in `states` at or before the row's timestamp, or null if none.

    Timestamp ties resolve to the state with the greatest remaining columns. To avoid a range join, the lookup
    timestamps are unioned with the states and the latest state is forward-filled.
    """
    state = F.struct(
        time_col, *(name for name in states.columns if name not in (key, time_col))
    )
    lookup_times = rows.select(key, time_col).distinct()
    matched_states = null_safe_join(
        states, lookup_times.select(key).distinct(), [key], "left_semi"
    ).distinct()
    timeline = materialize(
        matched_states.select(key, time_col, state.alias("_own")).unionByName(
            lookup_times, allowMissingColumns=True
        )
    )
    latest_state = F.max("_own")

    def apply_by_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "state", latest_state.over(Window.partitionBy(key).orderBy(time_col))
        )

    def apply_by_slice(df: DataFrame) -> DataFrame:
        prior_slices_window = (
            Window.partitionBy(key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_states = df.groupBy("_slice", key).agg(
            F.max(latest_state).over(prior_slices_window).alias("_carried")
        )
        slice_state = latest_state.over(
            Window.partitionBy("_slice", key).orderBy(time_col)
        )
        filled_state = F.coalesce(slice_state, "_carried").alias("state")
        return df.join(prior_states, ["_slice", key]).select(
            *timeline.columns, filled_state
        )

    resolved_states = (
        _split_hot_keys(timeline, key, time_col, apply_by_key, apply_by_slice)
        .filter(F.col("_own").isNull())
        .drop("_own")
    )
    return null_safe_join(rows, resolved_states, [key, time_col], "left")


def deduplicate_consecutive(
    rows: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    carry: Sequence[str] = (),
    greatest_per_time: bool = False,
) -> DataFrame:
    """Keep the first row of each run of consecutive equal values per key. Nulls compare equal and sort lowest.

    Rows with the same timestamp are ordered by value or, with `greatest_per_time`, reduced to the maximum value.
    Rows with the same key, timestamp and value must be exact duplicates. Adds three columns: `run_no`, the 1-based
    run number per key; `previous_value`, the value of the previous run; and `next`, a struct of the timestamp, value
    and `carry` columns from the first row of the next run (null for the last run).
    """
    event = F.struct(time_col, value_col, *carry)

    def find_run_starts(
        df: DataFrame, window: WindowSpec, *extra_cols: str
    ) -> DataFrame:
        return _filter_changed(df, F.struct(value_col), window).select(
            *rows.columns,
            *extra_cols,
            F.row_number().over(window).cast("long").alias("run_no"),
            F.col("_before")[value_col].alias("previous_value"),
            F.lead(event).over(window).alias("next"),
        )

    def apply_by_key(df: DataFrame) -> DataFrame:
        hashed, key_window = _window_by_hashed_key(df, key)
        if not greatest_per_time:
            return find_run_starts(hashed, key_window.orderBy(time_col, value_col))
        window = key_window.orderBy(time_col, F.desc(value_col))
        return find_run_starts(_filter_changed(hashed, F.col(time_col), window), window)

    def apply_by_slice(df: DataFrame) -> DataFrame:
        deduplicated = (
            latest_per_key(df, [key, time_col], [value_col])
            if greatest_per_time
            else df.distinct()
        )
        slice_window = Window.partitionBy("_slice", key).orderBy(time_col, value_col)
        run_starts = find_run_starts(deduplicated, slice_window, "_slice")
        is_first = F.col("run_no") == 1
        return (
            run_starts.join(
                _link_slices(run_starts, key, value_col, event), ["_slice", key]
            )
            .filter(~(is_first & F.col("_continues")))
            .select(
                *rows.columns,
                (F.col("run_no") + F.col("_offset")).alias("run_no"),
                F.when(is_first, F.col("_value_before"))
                .otherwise(F.col("previous_value"))
                .alias("previous_value"),
                F.coalesce("next", "_start_after").alias("next"),
            )
        )

    return _split_hot_keys(rows, key, time_col, apply_by_key, apply_by_slice)


def with_time_slices(rows: DataFrame, time_col: str, num_buckets: int) -> DataFrame:
    """Add `_slice`, an ID that increases every hour and at each boundary between `num_buckets` quantile buckets.

    Quantile boundaries are whole seconds, so a burst is split unless it falls within a single second.
    """
    num_buckets = min(max(num_buckets, 2), MAX_QUANTILES)
    with_seconds = rows.withColumn("_second", whole_seconds(time_col).cast("double"))
    boundaries = with_seconds.approxQuantile(
        "_second", [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="_second",
        outputCol="_quantile",
    )
    # Keep `_slice` non-nullable. Otherwise a join on it adds a filter to one side and Spark shuffles the rows twice.
    slice_id = F.coalesce(
        period_number(time_col, SECONDS_PER_HOUR) + F.col("_quantile").cast("long"),
        F.lit(0),
    )
    return bucketizer.transform(with_seconds).select(
        *rows.columns, slice_id.alias("_slice")
    )


def _split_hot_keys(
    rows: DataFrame,
    key: str,
    time_col: str,
    apply_by_key: Transform,
    apply_by_slice: Transform,
) -> DataFrame:
    """Route regular keys to `apply_by_key` and hot keys to `apply_by_slice`.

    If more than `MAX_LISTED_KEYS` keys are hot, all keys go to `apply_by_slice`.
    """
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    key_counts = rows.groupBy(key).count()
    hot_key_counts = dict(
        key_counts.filter(F.col("count") > threshold)
        .orderBy(key)
        .take(MAX_LISTED_KEYS + 1)
    )
    if not hot_key_counts:
        return apply_by_key(rows)
    if len(hot_key_counts) > MAX_LISTED_KEYS:
        return apply_by_slice(with_time_slices(rows, time_col, MAX_QUANTILES))
    is_hot = F.col(key).isin(list(hot_key_counts))
    sliced = with_time_slices(
        rows.filter(is_hot),
        time_col,
        math.ceil(sum(hot_key_counts.values()) / max(threshold, 1)),
    )
    return apply_by_key(rows.filter(~is_hot)).unionByName(apply_by_slice(sliced))


def _window_by_hashed_key(rows: DataFrame, key: str) -> tuple[DataFrame, WindowSpec]:
    """Return the rows, repartitioned by key with a `_hash` column, and a window partitioned by hash and key.

    IDs share a common prefix, so sorting by their hash first is much faster.
    """
    return rows.repartition(key).withColumn(
        "_hash", F.xxhash64(key)
    ), Window.partitionBy("_hash", key)


def _filter_changed(rows: DataFrame, value: Column, window: WindowSpec) -> DataFrame:
    """Keep rows whose non-null `value` differs from the previous row's value, which is added as `_before`."""
    return rows.withColumn("_before", F.lag(value).over(window)).filter(
        ~F.col("_before").eqNullSafe(value)
    )


def _link_slices(
    run_starts: DataFrame, key: str, value_col: str, event: Column
) -> DataFrame:
    """Compute the boundary metadata needed to merge runs across slices, for each slice that starts a new run.

    `_continues` is true when the slice's first row continues a run from an earlier slice.
    """
    key_window = Window.partitionBy(key).orderBy("_slice")
    prev_event = F.col("before")
    is_continuation = F.col("_continues")
    new_run_count = F.col("starts") - is_continuation.cast("int")
    first_run_start = F.when(is_continuation, F.col("second")).otherwise(F.col("first"))
    return (
        run_starts.filter((F.col("run_no") == 1) | F.col("next").isNull())
        .groupBy("_slice", key)
        .agg(
            F.max("run_no").alias("starts"),
            F.min(event).alias("first"),
            F.min("next").alias("second"),
            F.max(event).alias("last"),
        )
        .withColumn("before", F.lag("last").over(key_window))
        .withColumn(
            "_continues",
            prev_event.isNotNull()
            & prev_event[value_col].eqNullSafe(F.col("first")[value_col]),
        )
        .filter(new_run_count > 0)
        .select(
            "_slice",
            key,
            "_continues",
            prev_event[value_col].alias("_value_before"),
            (F.sum(new_run_count).over(key_window) - F.col("starts")).alias("_offset"),
            F.lead(first_run_start).over(key_window).alias("_start_after"),
        )
    )
