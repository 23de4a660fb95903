"""Quarantine landing rows that fail validation, and release the repairable ones to bronze."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import normalize_timestamp
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import to_bronze
from ticketlake.quality.landing import rule_violations
from ticketlake.schemas import TIMESTAMP_COLUMNS
from ticketlake.session import map_in_parallel, run_in_parallel
from ticketlake.sources.tables import CommitMetadata, Table

log = logging.getLogger(__name__)


def quarantine_table(lake: Lakehouse) -> Table:
    """Return the table of landing rows that failed validation, stored unmodified with their failure `reasons`."""
    return lake.table("bronze", "quarantined_requests")


def validate_and_append(
    lake: Lakehouse,
    landing_df: DataFrame,
    clock: datetime,
    marks: CommitMetadata | None = None,
) -> None:
    """Append valid rows to bronze and invalid rows to quarantine, provided the row counts reconcile with the input.

    `marks` identify the batch, so a retry after a failure between the two commits does not quarantine rows twice.
    """
    bronze = lake.bronze()
    quarantine = quarantine_table(lake)
    checked_df = landing_df.withColumn("reasons", rule_violations())
    valid_df = to_bronze(checked_df.filter(F.col("reasons") == ""), lake.env, clock)
    invalid_df = checked_df.filter(F.col("reasons") != "")
    ingest_date = clock.date().isoformat()
    bronze_folders, quarantine_folders = run_in_parallel(
        lake.spark,
        lambda: bronze.stage(valid_df, ingest_date),
        lambda: quarantine.stage(invalid_df, ingest_date),
    )
    staged_dfs = [
        lake.spark.read.parquet(folder.path)
        for folder in (*bronze_folders, *quarantine_folders)
    ]
    total_count, valid_count, invalid_count = map_in_parallel(
        lake.spark, DataFrame.count, [landing_df, *staged_dfs]
    )
    if valid_count + invalid_count != total_count:
        raise RuntimeError(
            f"{valid_count} accepted and {invalid_count} quarantined rows are not the {total_count} rows that landed"
        )
    if not marks or not marks.items() <= quarantine.marks.items():
        quarantine.commit(
            quarantine_folders, [], quarantine.schema_with(invalid_df.schema), marks
        )
    bronze.commit(bronze_folders, [], bronze.schema_with(valid_df.schema), marks)
    log.info("Accepted %d and quarantined %d landed rows", valid_count, invalid_count)


def repair_quarantined(df: DataFrame) -> DataFrame:
    """Normalize the timestamps of quarantined rows and return the rows that then pass validation."""
    normalized_df = df.drop("reasons").withColumns(
        {name: normalize_timestamp(name) for name in TIMESTAMP_COLUMNS}
    )
    return normalized_df.filter(rule_violations() == "")


def release_repaired(lake: Lakehouse, clock: datetime) -> None:
    """Append repairable rows quarantined since the last release to bronze. The originals remain in quarantine."""
    bronze = lake.bronze()
    quarantine = quarantine_table(lake)
    if new_folders := quarantine.folders_after(
        bronze.marks.get("quarantine_version", 0)
    ):
        repaired_df = to_bronze(
            repair_quarantined(quarantine.read(new_folders)), lake.env, clock
        )
        bronze.append(
            repaired_df,
            clock.date().isoformat(),
            {"quarantine_version": quarantine.version},
        )
