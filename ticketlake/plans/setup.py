"""Create the schemas and directories for an environment."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import LAYERS, Lakehouse, Layer
from ticketlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from ticketlake.sources.storage import StoragePath
from ticketlake.sources.tables import sql_string_literal

log = logging.getLogger(__name__)


def set_up(lake: Lakehouse) -> list[str]:
    """Create any missing schemas and directories, and return the environment's schema names from the catalog.

    Setup is idempotent. It also registers the tables found in storage, so it can restore a lost catalog.
    """
    StoragePath(lake.spark, lake.landing).make_folder()
    for layer in LAYERS:
        comment = f"{lake.schema(layer)} layer - {lake.env} environment"
        location = str(StoragePath(lake.spark, lake.folder(layer)))
        lake.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {lake.database(layer)} "
            f"COMMENT {sql_string_literal(comment)} LOCATION {sql_string_literal(location)}"
        )
        for table in lake.tables(layer):
            table.register()
    expected = sorted({lake.database(layer) for layer in LAYERS})
    actual = sorted(
        row[0]
        for row in lake.spark.sql(
            f"SHOW SCHEMAS LIKE {sql_string_literal('|'.join(expected))}"
        ).collect()
    )
    if actual != expected:
        raise RuntimeError(
            f"Setup should have left the schemas {expected}, but the catalog lists {actual}"
        )
    log.info("Environment %s has the schemas %s", lake.env, actual)
    return actual


def adopt_tables(
    lake: Lakehouse, bronze_path: str | None = None, silver_path: str | None = None
) -> None:
    """Initialize bronze, silver or both from external Parquet files. Raise `FileExistsError` if a target exists."""
    layers = (
        (bronze_path, lake.bronze(), BRONZE_SCHEMA),
        (silver_path, lake.silver(), SILVER_SCHEMA),
    )
    for path, table, schema in layers:
        if path and table.exists:
            raise FileExistsError(f"Table {table.name} exists already")
        if path:
            table.adopt(path, schema)


def describe_environment(lake: Lakehouse) -> DataFrame:
    """Return one row per layer with its schema comment, table count and total row count."""
    return reduce(
        DataFrame.unionByName, (_describe_layer(lake, layer) for layer in LAYERS)
    )


def _describe_layer(lake: Lakehouse, layer: Layer) -> DataFrame:
    tables = lake.tables(layer)
    all_rows_df = reduce(
        DataFrame.union,
        (table.read().select() for table in tables),
        lake.spark.range(0).select(),
    )
    return all_rows_df.agg(
        F.lit(lake.env).alias("env"),
        F.lit(layer).alias("layer"),
        F.lit(lake.spark.catalog.getDatabase(lake.database(layer)).description).alias(
            "schema_comment"
        ),
        F.lit(len(tables)).cast("long").alias("table_count"),
        F.count("*").alias("total_rows"),
    )
