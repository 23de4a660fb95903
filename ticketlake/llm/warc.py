"""Write and read splittable WARC 1.1 archives, either uncompressed or gzipped per record.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only emit candidates: each offset where a header parses, paired with the next record's offset as implied by
its length. Real records are the candidates reachable from the start of the file, and pointer jumping finds them for
all files at once. Each task first follows the successors within its own byte range, so the number of iterations is
logarithmic in a file's range count rather than its record count.

In a gzipped file the chain consists of gzip members, and a member's successor is the offset where its decompression
ends. Checksums cannot rule out false positives, since a payload that is itself an archive may be stored uncompressed.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.staging import Workspace, broadcast_if_small, stored
from ticketlake.sources.storage import StoragePath, TemporaryPath

# ISO 28500 profile for a record whose payload duplicates that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+)\r\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_RECORD_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_AHEAD_BYTES = 2**16
# Deflate's maximum compression ratio is about 1000:1, so one chunk decompresses to at most 16 MiB.
_INFLATE_BYTES = 2**14
_CANDIDATE_SCHEMA = pa.schema(
    {"file": pa.string(), "size": pa.int64(), "offset": pa.int64(), "exit": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_file: int = 100_000,
    gzipped: bool = False,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc` files in `folder`, which must not exist yet.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the lowest ID (nulls last) becomes a response record and the rest become revisits of it.
    Exact duplicate rows produce duplicate records. A null URL is written as `about:blank`, and a null ID omits the
    `WARC-Page-ID` field.

    With `gzipped`, the files are `.warc.gz` and each record is a separate gzip member, so they remain splittable.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    rows = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    # SHA-1 is vulnerable to collisions, so deduplicate on SHA-256 rather than on the WARC payload digest.
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256))).withColumn(
        "record_id", _record_id()
    )

    original_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    by_content = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = stored(
        by_content.agg(
            original_id.alias("original"), F.count("*").alias("copies")
        ).where("copies > 1")
    )
    joined = rows.join(
        broadcast_if_small(duplicates.drop("copies"), duplicates.count()),
        "content",
        "left",
    )
    write = _write_gzipped if gzipped else _write_plain
    records = joined.select(_build_record(captured_at).alias("record"))
    write(records, StoragePath(pages.sparkSession, folder), records_per_file)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 8 * 2**20, strict: bool = True
) -> DataFrame:
    """Read the records of all files at `path` through Arrow file systems, in parallel ranges of `range_bytes`.

    The output columns are `file`, `offset`, `record_id`, `record_type`, `page_id`, `url`, `refers_to` (a record ID),
    `payload` and `payload_digest` (Base32 SHA-1). A revisit has an empty payload and the digest from its header.
    A broken record chain raises an error if `strict` is set; otherwise the records before the break are returned.
    Gzipped files are detected by their magic bytes. For these, `offset` is the offset of the record's gzip member.
    Records must not span members, and a single-member file is streamed by one task.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    )
    ranges = files.select(
        F.col("path").alias("file"),
        F.col("length").alias("size"),
        start_offsets.alias("start"),
    )
    num_partitions = max(1, ranges.count())
    with Workspace(spark) as workspace:
        candidates = ranges.repartition(num_partitions).mapInArrow(
            lambda batches: _scan_candidates(batches, range_bytes),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
        entries = stored(
            _filter_reachable_candidates(workspace.store(candidates), workspace)
        )
    if strict:
        _validate_record_chains(files, entries)
    repartitioned = entries.repartition(num_partitions)
    return repartitioned.mapInArrow(
        lambda batches: _read_record_batches(batches, range_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write_plain(
    records: DataFrame, target: StoragePath, records_per_file: int
) -> None:
    writer = records.write.option("maxRecordsPerFile", records_per_file).option(
        "compression", "none"
    )
    writer.text(str(target), lineSep=_BLANK_LINE.decode())
    for name in target.names():
        (target / name).move_to(target / f"{name.removesuffix('.txt')}.warc")


def _write_gzipped(
    records: DataFrame, target: StoragePath, records_per_file: int
) -> None:
    """Stage gzipped files under unique names per task attempt, then commit those of successful attempts in one move."""
    if target.exists():
        raise FileExistsError(str(target))
    staging_dir = TemporaryPath(target.parent, "_draft-")
    staging_uri = str(staging_dir)
    commit_dir = staging_dir / "finished"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_iter = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        for first_record in record_iter:
            name = f"part-{uuid.uuid4()}.warc.gz"
            file_system, path = _resolve_file_system(f"{staging_uri}/{name}")
            with file_system.open_output_stream(
                path, compression=None, buffer_size=2**20
            ) as file:
                for record in chain(
                    [first_record], islice(record_iter, records_per_file - 1)
                ):
                    file.write(
                        zlib.compress(record + _BLANK_LINE, _GZIP_LEVEL, _GZIP_FORMAT)
                    )
            yield pa.record_batch({"name": [name]})

    try:
        commit_dir.make_folder()
        with Workspace(records.sparkSession) as workspace:
            written_files = workspace.store(
                records.select(F.col("record").cast("binary")).mapInArrow(
                    write_partition, "name string"
                )
            )
            for [name] in written_files.collect():
                (staging_dir / name).move_to(commit_dir / name)
        commit_dir.move_to(target)
    finally:
        staging_dir.remove()


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = F.md5(
        F.concat_ws(" ", F.col("page_id").cast("string"), F.hex("content"), "url")
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sha1_in_base32(payload: Column) -> Column:
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_CRLF, F.lit(first_line), *lines, F.lit(_CRLF))


def _build_record(captured_at: datetime) -> Column:
    payload = F.col("payload")
    is_revisit = F.col("original") != F.col("record_id")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    block = F.concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(payload),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _sha1_in_base32(payload)),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(_build_header("WARC/1.1", warc_fields), block)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(uri)
    return file_system.open_input_file(path)


def _is_gzipped(source: pa.NativeFile) -> bool:
    return source.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC


class _GzipMember:
    """A candidate gzip member. `prefetched` holds bytes read from `offset` on; `end` advances during decompression."""

    def __init__(self, source: pa.NativeFile, offset: int, prefetched: memoryview):
        self._source = source
        self._held = prefetched
        self.end = offset

    def records(self) -> Iterator[tuple[bytes, bytes]]:
        """Yield the header and block of each record.

        Raises `zlib.error` if the member is corrupt or contains anything other than complete records.
        """
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        buffer = bytearray()
        while not decompressor.eof and _RECORD_MAGIC.startswith(
            buffer[: len(_RECORD_MAGIC)]
        ):
            compressed = self._held or memoryview(
                self._source.read_at(_READ_AHEAD_BYTES, self.end)
            )
            chunk, self._held = compressed[:_INFLATE_BYTES], compressed[_INFLATE_BYTES:]
            if not chunk:
                break
            buffer += decompressor.decompress(chunk)
            self.end += len(chunk) - len(decompressor.unused_data)
            while (header := _HEADER.match(buffer)) and (end := _block_end(header)):
                if not buffer.startswith(_BLANK_LINE, end):
                    break
                yield bytes(header[1]), bytes(buffer[header.end() : end])
                del buffer[: end + len(_BLANK_LINE)]
        if buffer or not decompressor.eof:
            raise zlib.error("Not a gzip member of whole WARC records")

    def is_sound(self) -> bool:
        try:
            for _ in self.records():
                pass
        except zlib.error:
            return False
        return True


def _block_end(header: re.Match) -> int | None:
    length_match = _CONTENT_LENGTH.search(header[1])
    return length_match and header.end() + int(length_match[1])


def _scan_candidates(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate in a range with the `exit` offset where its successor chain leaves the range or breaks."""
    for batch in batches:
        for uri, file_size, start in zip(*batch.to_pydict().values()):
            exit_offsets: dict[int, int] = {}
            with _open_file(uri) as source:
                if _is_gzipped(source):
                    successors = _find_member_successors(source, start, range_bytes)
                else:
                    successors = _find_record_successors(
                        source, file_size, start, range_bytes
                    )
                for offset, successor in reversed(list(successors)):
                    exit_offsets[offset] = exit_offsets.get(successor, successor)
            columns = [
                [uri] * len(exit_offsets),
                [file_size] * len(exit_offsets),
                list(exit_offsets),
                list(exit_offsets.values()),
            ]
            yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)


def _find_record_successors(
    source: pa.NativeFile, file_size: int, start: int, range_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each well-formed candidate record that begins in the range."""
    data = source.read_at(range_bytes, start)
    # A header may extend past the end of the range, so read ahead to the next blank line.
    while start + len(data) < file_size and data.find(_BLANK_LINE, range_bytes - 1) < 0:
        data += source.read_at(
            max(_READ_AHEAD_BYTES, len(data) - range_bytes), start + len(data)
        )
    for header in _HEADER.finditer(data):
        end = _block_end(header)
        if (
            header.start() < range_bytes
            and end is not None
            and start + (record_end := end + len(_BLANK_LINE)) <= file_size
        ):
            trailer = (
                data[end:record_end]
                if record_end <= len(data)
                else source.read_at(record_end - end, start + end)
            )
            if trailer == _BLANK_LINE:
                yield start + header.start(), start + record_end


def _find_member_successors(
    source: pa.NativeFile, start: int, range_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each candidate gzip member of WARC records that begins in the range."""
    data = memoryview(source.read_at(range_bytes + len(_GZIP_MAGIC) - 1, start))
    for magic in re.finditer(_GZIP_MAGIC, data):
        member = _GzipMember(source, start + magic.start(), data[magic.start() :])
        if member.is_sound():
            yield start + magic.start(), member.end


def _filter_reachable_candidates(
    candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each range's entry point: its first candidate that is reachable from the start of the file."""
    entry_offsets = candidates.select(
        "file", F.explode(F.array("exit", F.lit(0))).alias("offset")
    ).distinct()
    entry_candidates = candidates.join(entry_offsets, ["file", "offset"], "left_semi")
    nodes = workspace.store(
        entry_candidates.withColumns(
            {"jump": F.col("exit"), "reached": F.col("offset") == 0}
        )
    )
    # Pointer jumping: after n iterations, a file's first 2**n entries are reached and each jump spans 2**n entries.
    while not nodes.where("offset = 0 AND jump < size").isEmpty():
        jump_targets = nodes.where("reached").select(
            "file", F.col("jump").alias("offset"), F.lit(True).alias("landed")
        )
        next_jumps = nodes.select(
            "file", F.col("offset").alias("jump"), F.col("jump").alias("further")
        )
        joined = nodes.join(jump_targets, ["file", "offset"], "left").join(
            next_jumps, ["file", "jump"], "left"
        )
        previous_nodes = nodes
        updates = {"jump": F.col("further"), "reached": F.coalesce("landed", "reached")}
        nodes = workspace.store(joined.withColumns(updates).select(*nodes.columns))
        workspace.release(previous_nodes)
    return nodes.where("reached").select("file", "offset", "exit")


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy(F.col("file").alias("path")).agg(
        F.max("exit").alias("end")
    )
    chains = (
        files.select("path", "length").join(chain_ends, "path", "left").fillna(0, "end")
    )
    if corrupt_file := chains.where("end < length").first():
        raise ValueError(
            f"{corrupt_file.path} has no valid WARC record at byte {corrupt_file.end}"
        )


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read records from validated byte ranges, in batches of about `range_bytes` of uncompressed data."""
    for batch in batches:
        for uri, start, end in zip(*batch.to_pydict().values()):
            records, buffered_bytes = [], 0
            with _open_file(uri) as source:
                if _is_gzipped(source):
                    raw_records = _read_gzipped_range(source, start, end, range_bytes)
                else:
                    raw_records = _read_plain_range(source, start, end)
                for offset, header, block in raw_records:
                    if buffered_bytes >= range_bytes:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
                    records.append(
                        {"file": uri, "offset": offset, **_parse_record(header, block)}
                    )
                    buffered_bytes += len(header) + len(block)
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_plain_range(
    source: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes, bytes]]:
    data = source.read_at(end - start, start)
    position = 0
    while position < len(data):
        header = _HEADER.match(data, position)
        block = data[header.end() : _block_end(header)]
        yield start + position, header[1], block
        position = header.end() + len(block) + len(_BLANK_LINE)


def _read_gzipped_range(
    source: pa.NativeFile, start: int, end: int, range_bytes: int
) -> Iterator[tuple[int, bytes, bytes]]:
    data = memoryview(source.read_at(min(end - start, range_bytes), start))
    offset = start
    while offset < end:
        member = _GzipMember(source, offset, data[offset - start :])
        for header, block in member.records():
            yield offset, header, block
        offset = member.end


def _parse_record(header: bytes, block: bytes) -> dict:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(_CRLF)
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    page_id_match = re.fullmatch(r"-?[0-9]{1,19}", fields.get("warc-page-id", ""))
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": page_id_match and int(page_id_match[0]),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }
