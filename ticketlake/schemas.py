"""Column names, table schemas and the status values used in reports."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Request columns, with the names and order used by the source store.
REQUEST_COLUMNS = (
    "request_id",
    "orderType",
    "requested_by_name",
    "request_created_at",
    "current_status",
    "last_updated_at",
    "latest_comment",
    "owner_name",
    "owner_email",
    "location",
    "department",
)
TIMESTAMP_COLUMNS = ("request_created_at", "last_updated_at")
CLEAN_COLUMNS = tuple(
    "order_type" if name == "orderType" else name for name in REQUEST_COLUMNS
)

# Status values after cleaning.
PENDING = "PENDING"
ON_HOLD = "ON HOLD"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
CANCELLED = "CANCELLED"
FINISHED_STATUSES = (COMPLETED, FAILED)
TERMINAL_STATUSES = (*FINISHED_STATUSES, CANCELLED)

STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, followed by the given nullable columns."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def _build_typed_schema(names: tuple[str, ...]) -> StructType:
    return build_schema(
        **{
            name: TIMESTAMP_TYPE if name in TIMESTAMP_COLUMNS else STRING_TYPE
            for name in names
        }
    )


LANDING_SCHEMA = build_schema(**dict.fromkeys(REQUEST_COLUMNS, STRING_TYPE))
DATED_LANDING_SCHEMA = build_schema(LANDING_SCHEMA, export_date=DateType())
BRONZE_SCHEMA = build_schema(
    _build_typed_schema(REQUEST_COLUMNS),
    _ingested_at=TIMESTAMP_TYPE,
    _source_file=STRING_TYPE,
    _env=STRING_TYPE,
)
SILVER_SCHEMA = build_schema(
    _build_typed_schema(CLEAN_COLUMNS),
    _ingested_at=TIMESTAMP_TYPE,
    _cleaned_at=TIMESTAMP_TYPE,
    effective_start_date=TIMESTAMP_TYPE,
    effective_end_date=TIMESTAMP_TYPE,
    is_current=BooleanType(),
)
