"""Gold job: fully refresh the summary tables from the current silver rows."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.functions.totals import sum_of
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators import summaries
from ticketlake.plans.history import read_current
from ticketlake.session import run_in_parallel
from ticketlake.sources.tables import Table

log = logging.getLogger(__name__)


class GoldTableSpec(NamedTuple):
    """A gold table's build function and the columns it is sorted by, descending, for display."""

    build: Callable[[DataFrame], DataFrame]
    shown_by: tuple[str, ...]


GOLD_TABLES = {
    "requests_by_status": GoldTableSpec(
        summaries.requests_by_status, ("total_requests",)
    ),
    "requests_by_department": GoldTableSpec(
        summaries.requests_by_department, ("department", "total_requests")
    ),
    "requests_by_location": GoldTableSpec(
        summaries.requests_by_location, ("location", "total_requests")
    ),
    "owner_workload": GoldTableSpec(summaries.owner_workload, ("total_requests",)),
}


def run_gold(
    lake: Lakehouse, clock: datetime, table_names: Iterable[str] = tuple(GOLD_TABLES)
) -> int:
    """Overwrite the gold tables from a single silver snapshot and return its number of current rows.

    Tables are built in parallel, and each scans only the columns it needs, which is cheaper than caching silver.
    Tables already published for this snapshot and `clock` are not rebuilt, so a retry builds only the rest.
    """
    silver = lake.silver()
    current_df = read_current(silver)
    inputs = [silver.snapshot_id, str(clock)]

    def publish_table(name: str) -> Table:
        table = lake.table("gold", name)
        if table.is_written_from(inputs):
            # The previous run may have been interrupted between the write and the catalog update.
            table.register()
        else:
            summary_df = (
                GOLD_TABLES[name]
                .build(current_df)
                .withColumn("_updated_at", time_literal(clock))
            )
            table.overwrite(summary_df, marks=table.marks_for(inputs))
        return table

    published = run_in_parallel(
        lake.spark, *(partial(publish_table, name) for name in table_names)
    )
    # Every summary counts each current row exactly once, so summing one avoids another scan of silver.
    input_count = (
        published[0].read().agg(sum_of("total_requests")).first()[0]
        if published
        else current_df.count()
    )
    log.info(
        "Published %s from %d current rows",
        [table.name for table in published],
        input_count,
    )
    return input_count


def read_gold(lake: Lakehouse, name: str) -> DataFrame:
    """Read a gold table in display order. Files do not preserve row order, so it is sorted on read."""
    return (
        lake.table("gold", name)
        .read()
        .orderBy(*map(F.desc_nulls_last, GOLD_TABLES[name].shown_by))
    )


def publish_cube(lake: Lakehouse) -> Table:
    """Overwrite the dashboard cube of request counts by every combination of department, location and status."""
    table = lake.table("gold", "requests_cube")
    table.overwrite(summaries.build_requests_cube(read_current(lake.silver())))
    return table
