"""Temporary environments for running jobs against the extracts in a data directory without modifying them."""

from datetime import datetime

from pyspark.sql import SparkSession

from ticketlake.lakehouse import Lakehouse
from ticketlake.plans.setup import adopt_tables, set_up
from ticketlake.sources.datasets import dataset_path
from ticketlake.sources.scratch import create_scratch_folder

# Fixed timestamps for consecutive runs, so results are reproducible across sessions.
FIRST_RUN = datetime(2030, 1, 1)
SECOND_RUN = datetime(2030, 1, 2)
THIRD_RUN = datetime(2030, 1, 3)


def create_empty_lakehouse(spark: SparkSession, env: str = "dev") -> Lakehouse:
    """Create an uninitialized lakehouse with its own storage root and catalog names."""
    root = create_scratch_folder(spark)
    return Lakehouse(spark, str(root), env, catalog=root.name)


def sandbox(
    spark: SparkSession, bronze_from: str | None = None, silver_from: str | None = None
) -> Lakehouse:
    """Create an initialized lakehouse, optionally seeding bronze and silver from the given data directories."""
    lake = create_empty_lakehouse(spark)
    set_up(lake)
    adopt_tables(
        lake,
        bronze_path=bronze_from and dataset_path(bronze_from, "raw_requests"),
        silver_path=silver_from and dataset_path(silver_from, "requests_scd"),
    )
    return lake
