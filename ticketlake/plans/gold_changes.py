"""Incrementally refresh the gold location table from the silver versions that were inserted or closed.

Distinct counts are not additive, so an auxiliary table stores additive row counts per cell: a combination of location,
status, department and order type. Changes are detected from `_cleaned_at` and `effective_end_date`, so silver must
close its versions at the merge's processing time. After a silver repair or rollback, run the full gold job; the next
incremental update then rebuilds its state.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.recorded import was_current
from ticketlake.operators.scd2 import END, IS_CURRENT
from ticketlake.operators.summaries import LOCATION_GROUP, requests_by_location
from ticketlake.sources.scratch import materialized
from ticketlake.sources.tables import Table

_CELL_COLUMNS = (*LOCATION_GROUP, "department", "order_type")


def rebuild_locations(lake: Lakehouse, as_of: datetime) -> None:
    """Rebuild the location table from the silver state just before `as_of`, as a baseline for incremental updates."""
    gold, cells = _open_location_tables(lake)
    counts_df = (
        lake.silver().read().filter(was_current(as_of)).groupBy(*_CELL_COLUMNS).count()
    )
    cells.overwrite(counts_df, marks=_build_checkpoint(gold, as_of))
    gold.overwrite(
        _summarize_cells(cells.read(), as_of), marks={"cells": cells.version}
    )


def update_locations(lake: Lakehouse, clock: datetime) -> None:
    """Insert, update or delete the groups whose rows changed since the last update. Others keep their `_updated_at`.

    If the gold and cell tables are out of sync, after an interrupted run or a full gold run, both are rebuilt first.
    """
    gold, cells = _open_location_tables(lake)
    if (cells.marks.get("gold"), gold.marks.get("cells")) != (
        gold.version,
        cells.version,
    ):
        rebuild_locations(lake, clock)
        gold, cells = _open_location_tables(lake)
    since = datetime.fromisoformat(cells.marks["counted_before"])
    with materialized(_compute_cell_deltas(lake.silver().read(), since)) as deltas_df:
        max_changed_at = deltas_df.agg(F.max("changed_at")).first()[0]
        if max_changed_at is None:
            return
        grouped_cells = (
            cells.read()
            .unionByName(deltas_df.drop("changed_at"))
            .groupBy(*_CELL_COLUMNS)
        )
        counts_df = grouped_cells.agg(F.sum("count").alias("count")).filter(
            F.col("count") > 0
        )
        cells.overwrite(
            counts_df,
            marks=_build_checkpoint(gold, max_changed_at + datetime.resolution),
        )
        changed_keys_df = deltas_df.select(*LOCATION_GROUP)
        updated_df = _summarize_cells(
            null_safe_join(cells.read(), changed_keys_df, LOCATION_GROUP, "left_semi"),
            clock,
        )
        unchanged_df = null_safe_join(
            gold.read(), changed_keys_df, LOCATION_GROUP, "left_anti"
        )
        gold.overwrite(
            unchanged_df.unionByName(updated_df), marks={"cells": cells.version}
        )


def _summarize_cells(cells_df: DataFrame, clock: datetime) -> DataFrame:
    return requests_by_location(cells_df, weight="count").withColumn(
        "_updated_at", time_literal(clock)
    )


def _compute_cell_deltas(silver_df: DataFrame, since: datetime) -> DataFrame:
    is_current = F.col(IS_CURRENT)
    was_counted = was_current(since)
    return (
        silver_df.filter((is_current & ~was_counted) | (was_counted & ~is_current))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.sum(F.when(is_current, 1).otherwise(-1)).alias("count"),
            F.max(F.when(is_current, F.col("_cleaned_at")).otherwise(F.col(END))).alias(
                "changed_at"
            ),
        )
    )


def _build_checkpoint(gold: Table, counted_before: datetime) -> dict[str, int | str]:
    return {"gold": gold.version + 1, "counted_before": counted_before.isoformat()}


def _open_location_tables(lake: Lakehouse) -> tuple[Table, Table]:
    return lake.table("gold", "requests_by_location"), lake.table(
        "gold", "location_cells"
    )
