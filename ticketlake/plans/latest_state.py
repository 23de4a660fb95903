"""SCD Type 1 table with the latest row per request. Unlike silver, it reflects changes to every column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import UPDATE_ORDER, clean_updates
from ticketlake.operators.latest import latest_per_key
from ticketlake.schemas import CLEAN_COLUMNS
from ticketlake.sources.partitions import (
    cluster_by_partition,
    id_range,
    get_partition_folders,
    collect_partition_labels,
    overwrite_id_ranges,
)
from ticketlake.sources.tables import Table


def build_initial_state(silver_df: DataFrame) -> DataFrame:
    """Return the most recently inserted version of each request, whether current or closed."""
    latest_df = latest_per_key(
        silver_df.select("_cleaned_at", *CLEAN_COLUMNS), ["request_id"]
    )
    return latest_df.select(*CLEAN_COLUMNS, F.lit("kept").alias("last_action"))


def upsert_newer(state_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Insert new requests and replace entire rows where bronze has a strictly newer update.

    Existing and incoming rows are deduplicated in a single aggregation, and the existing row wins timestamp ties. It
    keeps its `last_action`, so the upsert is idempotent.
    """
    other_columns = [
        name for name in CLEAN_COLUMNS if name not in ("request_id", *UPDATE_ORDER)
    ]
    combined_df = state_df.unionByName(
        clean_updates(bronze_df, *CLEAN_COLUMNS[1:]), allowMissingColumns=True
    )
    latest_df = combined_df.groupBy("request_id").agg(
        F.max(
            F.struct("last_updated_at", "last_action", "current_status", *other_columns)
        ).alias("row"),
        F.bool_or(F.col("last_action").isNotNull()).alias("was_stored"),
    )
    action = F.coalesce(
        "last_action", F.when(F.col("was_stored"), "updated").otherwise("inserted")
    )
    return latest_df.select("request_id", "row.*", "was_stored").select(
        *CLEAN_COLUMNS, action.alias("last_action")
    )


def update_latest_state(lake: Lakehouse) -> Table:
    """Upsert new bronze files into the affected ID ranges, bootstrapping the table from silver if it is missing."""
    table = lake.table("silver", "latest_state")
    bronze = lake.bronze()
    if not table.exists:
        table.overwrite(
            cluster_by_partition(build_initial_state(lake.silver().read()), id_range()),
            id_range(),
        )
    if new_folders := bronze.folders_after(table.marks.get("bronze_version", 0)):
        incoming_df = bronze.read(new_folders)
        ranges = collect_partition_labels(clean_updates(incoming_df), id_range())
        upserted_df = upsert_newer(
            table.read(get_partition_folders(table, ranges)), incoming_df
        )
        overwrite_id_ranges(
            table, upserted_df, ranges, {"bronze_version": bronze.version}
        )
    return table
