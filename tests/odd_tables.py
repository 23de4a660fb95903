"""Generate small random tables with nulls, whitespace padding, duplicates, ties and boundary timestamps.

All names, addresses, comments and malformed files are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ticketlake.sources.datasets import SCHEMAS, dataset_path

SKEWED_REQUEST_ID = "REQ1"
IDS = [
    *(f"REQ{number}" for number in range(2, 60)),
    " REQ2 ",
    "REQ3 ",
    "req4",
    "REQ5\t",
    "",
    "  ",
    None,
]
VALUES = {
    "orderType": ["Laptop", " Laptop", "laptop", "Access", "", " ", None],
    "requested_by_name": ["Ada Example", " Ada Example ", "Zoë Example", "", None],
    "current_status": [
        *(
            "Pending",
            " pending ",
            "Pending",
            "Completed",
            "COMPLETED ",
            "Failed",
            "failed",
        ),
        *("On Hold", "Cancelled", "Pending\t", "geprüft", "", None),
    ],
    "owner_name": ["Kim Example", "KIM EXAMPLE", " Lee Example", "", None],
    "owner_email": [
        "kim@example.org",
        " KIM@example.org",
        "lee@example.org",
        "Émile@example.org",
        "",
        " ",
        None,
    ],
    "location": ["Oslo", " Oslo", "Oslo ", "São Paulo", "￮", "😀", "", None],
    "department": ["IT", " IT ", "it", "R&D", "", None],
}
COMMENTS = [
    None,
    "",
    " ",
    " done ",
    'said "no"\nand left',
    "See also REQ7",
    "the vendor never answered",
]
UNREADABLE_TIMES = [
    *(
        None,
        "",
        "n/a",
        "2025-08-01",
        "2025-02-30 10:00:00",
        "2025-08-01 24:00:00",
        "2025-08-01 10:00:60",
    ),
    *(
        " 2025-09-21 10:00:00",
        "2025-09-21 10:00:00\n",
        "2025-09-21T10:00:00",
        "2025-09-21 10:00:00.5",
        "1758448800",
    ),
]
# Offsets that place updates exactly on, and just past, the session idle timeout and the pending request threshold.
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 1800, 3601, 9000, 72 * 3600, 72 * 3600 + 1, -1)
]
FILES = {
    "one.json": json.dumps(
        [
            {"request_id": 7, "orderType": True, "extra": "x"},
            {},
            {"location": " Oslo\n"},
        ]
    ),
    "MANY.JSON": json.dumps([{"request_id": "REQ2", "department": None}] * 2, indent=2),
    "cut.json": '[{"request_id": "REQ3"}, {"request_id": "RE',
    "lone.json": '{"request_id": "REQ4"}',
    "none.json": "[]",
    "some.csv": 'department,request_id\r\n"R&D, ""west""",REQ5\r\n\r\nIT\r\n',
    "notes.txt": "REQ6",
}


def write_edge_case_tables(data_dir: Path, rows: int = 600, seed: int = 1) -> str:
    """Write the test datasets. The larger tables have roughly `rows` rows, a third of which share one request ID."""
    rng = Random(seed)
    tables = {
        "request_tracking": _add_duplicates(
            rng,
            [
                _stringify_timestamps(rng, _random_request(rng, 6, 10))
                for _ in range(rows // 8)
            ],
        ),
        "export_watermarks": [{"env": "prod", "exported_until": "2025-09-01 00:00:00"}][
            :rows
        ],
        "landed_requests": _add_duplicates(
            rng, [_random_landing_row(rng) for _ in range(rows)]
        ),
        "raw_requests": _add_duplicates(
            rng, [_random_bronze_row(rng) for _ in range(rows)]
        ),
        "requests_scd": _deduplicate_versions(
            [_random_scd_row(rng) for _ in range(rows)]
        ),
        "request_files": [
            {"file_name": name, "file_text": text} for name, text in FILES.items()
        ][:rows],
        "events": _add_duplicates(rng, [_random_event(rng) for _ in range(rows // 5)]),
        "service_targets": [
            {"order_type": order_type, "target_hours": hours}
            for order_type, hours in zip(
                filter(None, VALUES["orderType"]), [120, None, 4][:rows]
            )
        ],
        "location_holidays": [_random_holiday(rng) for _ in range(rows // 10)],
    }
    for name, records in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])),
            dataset_path(str(data_dir), name),
        )
    return str(data_dir)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 5)


def _deduplicate_versions(versions: list[dict]) -> list[dict]:
    return list(
        {(row["request_id"], row["_cleaned_at"]): row for row in versions}.values()
    )


def _random_timestamp(rng: Random, first_month: int, last_month: int) -> datetime:
    day = datetime(
        2025, rng.randint(first_month, last_month), rng.choice([1, 2, 9, 15, 25, 27])
    )
    return day + rng.choice(OFFSETS)


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _random_request(rng: Random, first_month: int, last_month: int) -> dict:
    duplicate_refs = " and ".join(
        f"{rng.choice(['Duplicate', 'DUPLICATE'])} of REQ{rng.randrange(99)}"
        for _ in "ab"
    )
    return {
        **{column: rng.choice(values) for column, values in VALUES.items()},
        "request_id": SKEWED_REQUEST_ID if rng.random() < 1 / 3 else rng.choice(IDS),
        "request_created_at": _maybe_null(
            rng, _random_timestamp(rng, max(first_month - 1, 1), last_month)
        ),
        "last_updated_at": _maybe_null(
            rng, _random_timestamp(rng, first_month, last_month)
        ),
        "latest_comment": (
            duplicate_refs if rng.random() < 0.04 else rng.choice(COMMENTS)
        ),
    }


def _stringify_timestamps(rng: Random, request: dict) -> dict:
    timestamp_cols = ("request_created_at", "last_updated_at")
    return request | {
        name: str(request[name]) if request[name] else rng.choice(UNREADABLE_TIMES)
        for name in timestamp_cols
    }


def _random_landing_row(rng: Random) -> dict:
    request = _random_request(rng, 8, 9)
    updated_on = (
        request["last_updated_at"].date()
        if request["last_updated_at"]
        else date(2025, 9, 1)
    )
    return _stringify_timestamps(rng, request) | {
        "export_date": updated_on + timedelta(days=rng.choice([-1, 0, 3, 4, 40]))
    }


def _random_bronze_row(rng: Random) -> dict:
    request = _random_request(rng, 4, 7)
    ingested_at = _random_timestamp(rng, 4, 7)
    if request["last_updated_at"] and rng.random() < 0.1:
        request["last_updated_at"] += timedelta(microseconds=500_000)
    return request | {
        "_ingested_at": ingested_at,
        "_source_file": f"{ingested_at:%m%d}.parquet",
        "_env": "dev",
    }


def _random_scd_row(rng: Random) -> dict:
    request = _random_request(rng, 1, 3)
    return request | {
        "request_id": (request["request_id"] or "").strip(" "),
        "order_type": request["orderType"],
        "current_status": request["current_status"]
        and request["current_status"].strip(" ").upper(),
        "latest_comment": request["latest_comment"] or "No comment",
        "_ingested_at": _random_timestamp(rng, 1, 3),
        "_cleaned_at": _random_timestamp(rng, 1, 3),
        "effective_start_date": request["last_updated_at"],
        "effective_end_date": rng.choice([None, _random_timestamp(rng, 1, 4)]),
        "is_current": rng.random() < 0.4,
    }


def _random_holiday(rng: Random) -> dict:
    holiday_date = _maybe_null(rng, _random_timestamp(rng, 3, 7).date())
    return {"location": rng.choice(VALUES["location"]), "holiday_date": holiday_date}


def _random_event(rng: Random) -> dict:
    return {
        "event_id": rng.randrange(50),
        "ts": _maybe_null(rng, datetime(2024, 1, rng.choice([1, 10, 11, 20, 21, 30]))),
        "user_id": _maybe_null(rng, rng.randrange(20)),
        "event_type": rng.choice(["click", "Click", "view", "", None]),
    }
