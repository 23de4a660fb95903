"""Spark helpers shared by the operators: input projection, staging tables and joins against document text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import changed_settings
from ticketlake.sources.scratch import create_scratch_folder, get_checkpoint_folder
from ticketlake.sources.storage import StoragePath, TemporaryPath, unique_name

MAX_BROADCAST_ROWS = 500_000

_MAX_BUCKETS = 100_000

# A hot key with a third of all rows must be spread over a third of the partitions to avoid skew.
_HOT_SHARE_DIVISOR = 3
_MIN_SALTS = 16

# Rows can be several megabytes. Small row groups and frequent size checks bound writer and reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_WHILE_WRITING = {
    # Shuffle files are not reused once the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, so limit its size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "14m",
}


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket column and bucket count. A join on that column shuffles only the other side."""

    column: str
    count: int


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with operator columns. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def write_table(
    rows: DataFrame, path: StoragePath, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write the rows to a new directory as Parquet and read them back."""
    spark = rows.sparkSession
    writer = rows.write.format("parquet").options(path=str(path), **_PARQUET_OPTIONS)
    for name, dtype in rows.dtypes:
        if dtype == "array<binary>":
            # Pages of packed numbers rarely repeat, so dictionary encoding would hash all their bytes for no benefit.
            writer.option(f"parquet.enable.dictionary#{name}.list.element", "false")
    with changed_settings(spark, _WHILE_WRITING):
        if buckets is None:
            writer.save()
            return spark.read.schema(rows.schema).parquet(str(path))
        # Bucketing requires a catalog entry. The DataFrame retains the bucket spec, so the entry can be dropped early.
        name = f"ticketlake_{unique_name()}"
        writer.bucketBy(min(buckets.count, _MAX_BUCKETS), buckets.column).saveAsTable(
            name
        )
        table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return table


def stored(rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Materialize the rows on shared storage for the lifetime of the application."""
    return write_table(rows, create_scratch_folder(rows.sparkSession) / "rows", buckets)


class Workspace:
    """Context manager for temporary tables on shared storage. They survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._shared = get_checkpoint_folder(spark)
        self._folders: dict[DataFrame, TemporaryPath] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
        """Materialize the rows and truncate their lineage."""
        temp_path = TemporaryPath(self._shared, "ticketlake_")
        table = write_table(rows, temp_path, buckets)
        self._folders[table] = temp_path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).remove()


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `MAX_BROADCAST_ROWS`.

    Assumes a few numbers per row. Broadcasting avoids shuffling document text; above the limit, both sides shuffle.
    """
    return F.broadcast(narrow_df) if row_count <= MAX_BROADCAST_ROWS else narrow_df


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join on `key`, salting by the hash of column `salt_by` to distribute each key's rows across tasks.

    Adaptive query execution detects skew from join input size, so it misses narrow rows that each match a full
    text. Each `lookup` row is first replicated once per salt used by its key. `rows` is read twice.
    """
    num_salts = max(
        _MIN_SALTS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // _HOT_SHARE_DIVISOR,
    )
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts))
    )
    salted_lookup = salted_rows.select(key, "_salt").distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, "_salt"]).drop("_salt")


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is not in `excluded`, preserving all columns. Rows with a null id are kept."""
    ids = stored(excluded.select("doc_id"))
    return documents.join(
        broadcast_if_small(ids, ids.count()),
        documents["doc_id"] == ids["doc_id"],
        "left_anti",
    )
