"""Micro-batch processing with exactly-once writes to each target table.

These jobs never drop late rows, so they cannot use a watermark to evict state. Aggregation state is kept in Spark's
state store. All other state is kept in tables, because Spark's other stateful operators shuffle every row of a key to
one task, whereas a batch job partially aggregates them before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ticketlake.operators.latest import deduplicate_new_keys
from ticketlake.session import changed_settings
from ticketlake.sources.compaction import compact
from ticketlake.sources.partitions import (
    cluster_by_partition,
    event_date,
    get_partition_folders,
    collect_partition_labels,
    read_folders,
)
from ticketlake.sources.storage import StoragePath
from ticketlake.sources.tables import CommitMetadata, Table

# Number of batches between compactions of the folders that appends add to each partition.
BATCHES_PER_FOLDER = 32

# State that grows with time rather than data volume needs few shuffle partitions, regardless of cluster size.
SMALL_STATE = {"spark.sql.shuffle.partitions": "4"}

_STARTING = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. After a restart, Spark may replay the last batch with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> CommitMetadata:
        """Commit metadata to save with a write so that `is_stored_in` can detect a replay."""
        return {self.stream_id: self.number}

    def is_stored_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.marks.get(self.stream_id, -1) >= self.number

    def append_to(
        self, table: Table, rows: DataFrame, partition_col: Column | None = None
    ) -> None:
        """Idempotently append rows derived from this batch. Without `partition_col`, partition by batch ID range."""
        if self.is_stored_in(table):
            return
        batch_group, index_in_group = divmod(self.number, BATCHES_PER_FOLDER)
        if index_in_group == 0:
            compact(table)
        if partition_col is None:
            table.append(rows, f"batches-{batch_group}", self.marks)
        else:
            table.append(
                cluster_by_partition(rows, partition_col), partition_col, self.marks
            )

    def append_unseen(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate rows against the table and append them idempotently, partitioned by event date."""
        self.append_to(
            table, deduplicate_against_table(table, rows, keys), event_date()
        )


def deduplicate_against_table(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key not already in `table`, which must be partitioned by event date.

    `keys` must include `last_updated_at`, because only the partitions for the incoming rows' dates are read.
    """
    matching_folders = (
        get_partition_folders(table, collect_partition_labels(rows, event_date()))
        if table.folders
        else []
    )
    return deduplicate_new_keys(
        rows, read_folders(table, matching_folders, like=rows).select(*keys)
    )


def build_batch_writer(
    stream: DataFrame, checkpoint: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that passes each batch to `handler` and saves its progress in `checkpoint`."""
    metadata_path = StoragePath(stream.sparkSession, checkpoint) / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(batch_df, metadata_path.read_json()["id"], batch_id))

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def drain_streams(
    spark: SparkSession,
    *writers: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the streams concurrently until all available data is processed. The next run resumes from their checkpoints.

    A stream copies the session config when it starts, so `settings` are applied to the session only during startup.
    """
    # A batch lists and writes many small folders. By default, Spark uses one listing task per folder and one write task.
    small_folder_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    }
    with changed_settings(spark, small_folder_settings), ExitStack() as stack:
        queries = []
        with _STARTING, changed_settings(spark, settings or {}):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def run_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[MicroBatch], None]
) -> None:
    """Process all available data in a single stream, calling `handler` for each micro-batch."""
    drain_streams(stream.sparkSession, build_batch_writer(stream, checkpoint, handler))
