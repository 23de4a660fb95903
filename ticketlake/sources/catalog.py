"""Overwrite file-based catalog tables created by external code."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ticketlake.sources.storage import StoragePath, unique_name
from ticketlake.sources.tables import sql_string_literal


def overwrite_table(name: str, df: DataFrame) -> None:
    """Overwrite a table, preserving its format, partitioning and bucketing. `df` may read from the same table.

    Data is written to a new sibling folder and the table location is then updated: atomically if the table is
    unpartitioned, otherwise one partition at a time. Cleaning up the old files is left to the table's owner.
    """
    spark, suffix = df.sparkSession, unique_name()
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if "Location" not in details:
        raise ValueError(f"{name} is not a table of files")
    folder = re.sub(
        r"(__merge_\w+)?/?\Z", f"__merge_{suffix}", details["Location"], count=1
    )
    staging_table = f"ticketlake_merge_{suffix}"
    spark.sql(
        f"CREATE TABLE {staging_table} LIKE {name} LOCATION {sql_string_literal(folder)}"
    )
    try:
        df.select(*spark.table(name).columns).write.insertInto(staging_table)
    finally:
        spark.sql(f"DROP TABLE {staging_table}")

    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(folder)}")
    if "# Partition Information" in details:
        for [partition] in spark.sql(f"SHOW PARTITIONS {name}").collect():
            column_values = (
                map(unquote, segment.split("=")) for segment in partition.split("/")
            )
            spec = ", ".join(
                f"`{column}` = {sql_string_literal(value)}"
                for column, value in column_values
            )
            (location := StoragePath(spark, folder) / partition).make_folder()
            spark.sql(
                f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {sql_string_literal(str(location))}"
            )
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
