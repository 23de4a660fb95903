"""Consistency checks across the layers of an environment, for example after a recovery."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import get_latest_updates
from ticketlake.operators.joins import null_safe_join
from ticketlake.plans.gold import GOLD_TABLES
from ticketlake.plans.history import read_current
from ticketlake.plans.silver import deleted_requests_table
from ticketlake.sources.partitions import read_folders


def check_layers(lake: Lakehouse) -> DataFrame:
    """Return the number of `violations` per `check_name`. All are 0 after runs with the default SCD2 config.

    Every request in bronze must be in silver. Unless it was closed as deleted, every request in silver must have
    exactly one current version, whose status must match its latest update in bronze. Each gold table must match the
    result of a refresh; a group with incorrect counts is reported as both an extra row and a missing row.
    """
    silver = lake.silver()
    deleted = deleted_requests_table(lake)
    current = read_current(silver)
    latest_updates = get_latest_updates(lake.bronze().read())
    current_counts = (
        silver.read()
        .groupBy("request_id")
        .agg(F.count_if("is_current").alias("current_rows"))
    )
    closed_ids = current_counts.filter("current_rows = 0").select("request_id")
    statuses = current.select(
        "request_id", F.col("current_status").alias("stored")
    ).distinct()
    outdated = null_safe_join(statuses, latest_updates, ["request_id"]).filter(
        "stored IS DISTINCT FROM current_status"
    )
    violations = {
        "missing_from_silver": latest_updates.join(
            current_counts, "request_id", "left_anti"
        ),
        "no_current_version": closed_ids.subtract(
            read_folders(deleted, deleted.folders, like=closed_ids)
        ),
        "several_current_versions": current_counts.filter("current_rows > 1"),
        "outdated_status": outdated.select("request_id").distinct(),
    }
    for name, summary in GOLD_TABLES.items():
        published = lake.table("gold", name).read().drop("_updated_at")
        violations[f"outdated_{name}"] = _symmetric_difference(
            published, summary.build(current)
        )
    violation_counts = (
        df.agg(F.lit(name).alias("check_name"), F.count("*").alias("violations"))
        for name, df in violations.items()
    )
    return reduce(DataFrame.unionByName, violation_counts)


def validate_consistency(lake: Lakehouse) -> None:
    """Raise a `RuntimeError` listing the failed checks if the layers are inconsistent."""
    if failed_checks := dict(
        check_layers(lake).filter(F.col("violations") > 0).collect()
    ):
        raise RuntimeError(f"The layers of {lake.env} disagree: {failed_checks}")


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    signed_rows = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    return (
        signed_rows.groupBy(*left.columns)
        .agg(F.sum("_side").alias("_balance"))
        .filter(F.col("_balance") != 0)
    )
