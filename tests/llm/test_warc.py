"""Tests that WARC archives round-trip exactly, regardless of record-like payloads or byte-range boundaries."""

import gzip
import random
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.llm.corpus import read_rows, make_df
from ticketlake.llm.queries import archived_pages
from ticketlake.llm.warc import read_archives, write_archives
from ticketlake.session import map_in_parallel

CAPTURED_AT = datetime(2030, 1, 1)


def record(block: bytes, length: int | None = None) -> bytes:
    length = len(block) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (length, block)
    )


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id="int64", url="string", html="string")


@pytest.mark.parametrize("range_bytes", [37, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    # Synthetic record-like payloads: a valid chain, a record ending with its enclosing record, and an oversized length.
    blocks = [
        record(b"a") * 3,
        record(b"b")[:-4],
        record(b"c", 10**9),
        b"WARC/1.1\r\n" * 9,
        bytes(range(256)),
        b"",
    ]
    (tmp_path / "odd name%20.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "empty.warc").touch()
    records = read_archives(spark, str(tmp_path), range_bytes).collect()
    assert [
        row.payload for row in sorted(records, key=lambda row: row.offset)
    ] == blocks


def test_malformed_record_raises_only_in_strict_mode(spark, tmp_path):
    # A synthetic archive whose second record has an incorrect Content-Length.
    (tmp_path / "broken.warc").write_bytes(
        record(b"good") + record(b"bad", 2) + record(b"lost")
    )
    with pytest.raises(ValueError, match=f"at byte {len(record(b'good'))}"):
        read_archives(spark, str(tmp_path))
    assert to_row_multiset(
        read_archives(spark, str(tmp_path), strict=False), "payload"
    ) == {(b"good",): 1}


@pytest.mark.parametrize("range_bytes", [4099, 10**6])
def test_ignores_gzip_members_embedded_in_payloads(spark, tmp_path, range_bytes):
    # Synthetic payloads that are themselves gzipped archives. Compression level 0 stores their members verbatim.
    inner_member = gzip.compress(record(b"inner"))
    blocks = [
        inner_member * 200,
        inner_member[:-5],
        b"\x1f\x8b\x08" * 50,
        random.Random(0).randbytes(40_000),
        b"",
    ]
    members = [gzip.compress(record(block), 0) for block in blocks]
    (tmp_path / "by_record.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "whole").write_bytes(gzip.compress(b"".join(map(record, blocks))))
    rows = read_archives(spark, str(tmp_path), range_bytes).collect()
    offsets = [sum(map(len, members[:index])) for index in range(len(members))]
    assert sorted(
        (row.offset, row.payload) for row in rows if row.file.endswith(".gz")
    ) == list(zip(offsets, blocks))
    assert [row.payload for row in rows if row.file.endswith("whole")] == blocks


def test_corrupt_gzip_member_raises_only_in_strict_mode(spark, tmp_path):
    # Simulated corruption: a truncated member, a bad checksum, and a record with an incorrect Content-Length.
    valid_member = gzip.compress(record(b"good"))
    corrupt_tails = [
        valid_member[:-3],
        valid_member[:-8] + bytes(4) + valid_member[-4:] + valid_member,
        gzip.compress(record(b"bad", 2)) + valid_member,
    ]
    for i, tail in enumerate(corrupt_tails):
        (tmp_path / f"{i}.warc.gz").write_bytes(valid_member + tail)
    with pytest.raises(ValueError, match=f"at byte {len(valid_member)}"):
        read_archives(spark, str(tmp_path))
    assert to_row_multiset(
        read_archives(spark, str(tmp_path), strict=False), "offset", "payload"
    ) == {(0, b"good"): 3}


def test_output_of_failed_task_attempts_is_not_committed(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    ids_df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id long"
    )
    pages_df = ids_df.select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.col("id").alias("html")
    )
    write_archives(
        pages_df, f"{tmp_path}/out", CAPTURED_AT, records_per_file=4_000, gzipped=True
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    ]
    assert sum(content.count(b"WARC-Type: response") for content in contents) == 60_000
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    with pytest.raises(FileExistsError):
        write_archives(
            make_pages_df(spark, []), f"{tmp_path}/out", CAPTURED_AT, gzipped=True
        )


@pytest.mark.parametrize(("gzipped", "suffix"), [(False, "warc"), (True, "warc.gz")])
def test_only_duplicates_meeting_min_size_become_revisit_records(
    spark, tmp_path, gzipped, suffix
):
    large_payload = record(b"quoted").decode() + "é"
    pages = [
        (3, "u3", large_payload),
        (2, "u2\r\nX: y", large_payload),
        (None, None, large_payload),
        (4, "u", None),
        *[(5, "u", "")] * 2,
    ]
    options = {"min_revisit_bytes": 1, "records_per_file": 1, "gzipped": gzipped}
    write_archives(
        make_pages_df(spark, pages), f"{tmp_path}/out", CAPTURED_AT, **options
    )
    records = read_archives(spark, f"{tmp_path}/out").collect()
    assert Counter(
        (row.page_id, row.url, row.record_type, row.payload) for row in records
    ) == {
        (2, "u2%0D%0AX: y", "response", large_payload.encode()): 1,
        (3, "u3", "revisit", b""): 1,
        (None, "about:blank", "revisit", b""): 1,
        (4, "u", "response", b""): 1,
        (5, "u", "response", b""): 2,
    }
    original, revisit = (
        next(row for row in records if row.page_id == page_id) for page_id in (2, 3)
    )
    assert (revisit.refers_to, revisit.payload_digest) == (
        original.record_id,
        original.payload_digest,
    )
    assert len(list(tmp_path.glob(f"out/*.{suffix}"))) == len(pages)


def test_corpus_page_payloads_round_trip(spark, corpus_dirs):
    results = map_in_parallel(
        spark,
        lambda corpus_dir: archived_pages(spark, corpus_dir).collect(),
        corpus_dirs,
    )
    for corpus_dir, rows in zip(corpus_dirs, results):
        expected, first_page_ids = [], {}
        for page_id, html in sorted(read_rows(corpus_dir, "pages", "page_id", "html")):
            payload = (html or "").encode()
            dedup_fields = (
                ("revisit", first_page_ids[payload])
                if payload in first_page_ids
                else ("response", None)
            )
            first_page_ids.setdefault(payload, page_id)
            expected.append(
                (
                    page_id,
                    len(payload),
                    b32encode(sha1(payload).digest()).decode(),
                    *dedup_fields,
                )
            )
        assert sorted(map(tuple, rows)) == expected
