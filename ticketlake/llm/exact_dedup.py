"""Exact deduplication as a stateful stream over Parquet files, using only DataFrame functions.

Spark's RocksDB state store keeps one entry per digest indefinitely: the id, file and row of the first document seen
with that digest. Documents with a matching digest are compared with that document byte for byte, so hash collisions
never cause false duplicates. Text is not stored in the state, and duplicates are partially aggregated before the
shuffle, so a hot key covering a third of all rows costs the state store no more than any other key.
"""

import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.staging import Workspace, broadcast_if_small, stored, write_table
from ticketlake.llm.texts import WHITESPACE
from ticketlake.session import changed_settings
from ticketlake.sources.scratch import create_scratch_folder
from ticketlake.sources.storage import StoragePath, TemporaryPath

_DOCUMENTS = "doc_id long, text string"
_DECISIONS = (
    "doc_id long, digest string, variant string, n_chars int, file string, row long"
)
_LOCATOR = ["file", "row"]
_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 hash as lowercase hexadecimal. This is the default digest."""
    return F.sha2(text, 256)


def deduplicate_files(
    spark: SparkSession,
    source: str,
    state_dir: str,
    digest: Callable[[Column], Column] = sha256,
    bytes_per_batch: int = 2**40,
) -> DataFrame:
    """Ingest Parquet files at `source` not yet tracked in `state_dir` and return duplicate groups for all rows so far.

    Texts are duplicates if they are identical after removing ASCII whitespace; null text is treated as empty. Each
    group keeps the longest text in code points, with ties broken by lowest id (nulls last), then by file and row, so
    exactly one row is kept even when entire rows are duplicated. Files must not be modified after ingestion.

    The result has one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`, `file` and `row`. To
    resume after any interruption, call again with the same arguments.
    """
    state_path = StoragePath(spark, state_dir)
    decisions_path = state_path / "decisions"
    decisions_path.make_folder()

    # Use a glob pattern so the source can be either a single file or a directory.
    parent, _, name = _escape_glob(str(StoragePath(spark, source))).rpartition("/")
    reader = spark.readStream.schema(_DOCUMENTS).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    documents = reader.option("maxFileAge", "36500d").parquet(f"{parent}/{{{name}}}")
    incoming = documents.select(
        "doc_id",
        digest(_normalized_content()).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        *_row_locator_columns(),
    )
    # The timestamp is fixed per micro-batch, even on replay, so a digest's first-seen document never changes.
    state_entry = F.struct(F.current_timestamp().alias("seen_at"), "doc_id", *_LOCATOR)
    first_seen = (
        incoming.select("digest", state_entry.alias("first"))
        .groupBy("digest")
        .agg(F.min("first").alias("first"))
    )

    def write_decisions(batch: DataFrame, batch_id: int) -> None:
        staging_path = TemporaryPath(state_path, "_draft-")
        target_path = decisions_path / f"batch-{batch_id}"
        try:
            # Writing the batch updates the state store, so this must also run for replayed batches.
            batch.write.parquet(f"{staging_path}/batch")
            if not target_path.exists():
                staged_batch = spark.read.schema(batch.schema).parquet(
                    _escape_glob(f"{staging_path}/batch")
                )
                with Workspace(spark) as workspace:
                    write_table(
                        _detect_hash_collisions(staged_batch, workspace),
                        staging_path / "decisions",
                    )
                (staging_path / "decisions").move_to(target_path)
        finally:
            staging_path.remove()

    writer = incoming.unionByName(
        first_seen, allowMissingColumns=True
    ).writeStream.outputMode("update")
    writer = writer.option("checkpointLocation", f"{state_path}/checkpoint").trigger(
        availableNow=True
    )
    with changed_settings(spark, _STATE_ON_DISK):
        writer.foreachBatch(write_decisions).start().awaitTermination()
    return _build_duplicate_groups(
        spark.read.schema(_DECISIONS).parquet(
            _escape_glob(str(decisions_path)), recursiveFileLookup=True
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns. The input is staged as files and streamed."""
    spark = documents.sparkSession
    scratch_dir = create_scratch_folder(spark)
    staged_columns = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(documents.columns)
    ]
    staged = write_table(documents.toDF(*staged_columns), scratch_dir / "documents")
    groups = deduplicate_files(
        spark, f"{scratch_dir}/documents", f"{scratch_dir}/state"
    )
    duplicates = stored(groups.filter(~F.col("kept")).select(*_LOCATOR))
    deduplicated = staged.select("*", *_row_locator_columns()).join(
        broadcast_if_small(duplicates, duplicates.count()), _LOCATOR, "left_anti"
    )
    return deduplicated.select(*staged_columns).toDF(*documents.columns)


def _normalized_content() -> Column:
    return reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITESPACE,
        F.coalesce("text", F.lit("")),
    )


def _row_locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _detect_hash_collisions(batch: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `variant` to incoming rows: their content if it differs from the digest's first document, otherwise null."""
    incoming = batch.filter(F.col("first").isNull()).drop("first")
    first_seen = batch.filter(F.col("first").isNotNull()).select("digest", "first")
    digest_matches = incoming.join(first_seen, "digest").filter(
        "file != first.file OR row != first.row"
    )
    locator_pair = F.array(
        F.struct("digest", *_LOCATOR, F.lit(False).alias("is_first")),
        F.struct("digest", "first.file", "first.row", F.lit(True).alias("is_first")),
    )
    rows_to_fetch = workspace.store(
        digest_matches.select(F.inline(locator_pair)).distinct()
    )
    rows_per_file = dict(rows_to_fetch.groupBy("file").count().collect())
    if not rows_per_file:
        return incoming.withColumn("variant", F.lit(None).cast("string"))

    paths = [_escape_glob(unquote(file)) for file in rows_per_file]
    texts = (
        batch.sparkSession.read.schema(_DOCUMENTS)
        .parquet(*paths)
        .select("text", *_row_locator_columns())
    )
    fetched = texts.join(
        broadcast_if_small(rows_to_fetch, sum(rows_per_file.values())), _LOCATOR
    )
    contents = workspace.store(
        fetched.select(
            "digest", *_LOCATOR, "is_first", _normalized_content().alias("variant")
        )
    )
    expected_contents = contents.filter("is_first").select(
        "digest", F.col("variant").alias("expected")
    )
    collisions = (
        contents.filter("NOT is_first")
        .join(expected_contents, "digest")
        .filter("variant != expected")
    )
    return incoming.join(collisions.select(*_LOCATOR, "variant"), _LOCATOR, "left")


def _build_duplicate_groups(decisions: DataFrame) -> DataFrame:
    members = decisions.withColumn("content", F.concat_ws(" ", "digest", "variant"))
    sort_key = F.struct(
        -F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", *_LOCATOR
    )
    groups = stored(
        members.groupBy("content").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
    )
    return members.join(groups, "content").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.expr("file = best.file AND row = best.row").alias("kept"),
        "digest",
        *_LOCATOR,
    )
