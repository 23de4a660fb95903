"""Parsers for requests submitted as JSON or CSV files.

The input has one row per file, with `file_name` and `file_text`. Spark's built-in readers would apply one header to
all CSV files and accept the complete objects of a truncated JSON file, so each file is parsed as a string instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ticketlake.schemas import LANDING_SCHEMA, REQUEST_COLUMNS
from ticketlake.sources.storage import unique_name

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match an optional quoted section, then unquoted text up to a comma or line ending. All quantifiers are possessive,
# so the regex engine neither backtracks nor recurses, regardless of field length.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under `folder` as one row, with its path as `file_name`."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("file_text"),
    )


def parse_json_requests(files_df: DataFrame) -> DataFrame:
    """Parse each `.json` file holding one complete array of objects into one row per object. Values remain strings."""
    parsed_df = files_df.filter(_has_suffix(".json")).select(
        "file_name", _parse_json_objects().alias("objects")
    )
    requests_df = parsed_df.select(
        "file_name", F.explode_outer("objects").alias("request")
    )
    return requests_df.filter(F.col("request").isNotNull()).select(
        "file_name", "request.*"
    )


def parse_csv_requests(files_df: DataFrame) -> DataFrame:
    """Parse each `.csv` file into one row per record, mapping fields to request columns by that file's header.

    Empty fields remain empty strings. Columns missing from the header or from a short record are null.
    """
    lines = F.array_remove(F.regexp_extract_all("file_text", F.lit(_CSV_RECORD)), "")
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in REQUEST_COLUMNS)
    )
    records_df = (
        files_df.filter(_has_suffix(".csv"))
        .select("file_name", lines.alias("lines"))
        .withColumn("header", _parse_csv_fields(F.get("lines", 0)))
        .withColumn("positions", positions)
        .select(
            "file_name",
            "positions",
            F.explode(F.slice("lines", 2, F.size("lines"))).alias("record"),
        )
        .withColumn("fields", _parse_csv_fields(F.col("record")))
    )
    request_cols = (
        F.get("fields", F.col("positions")[i]).alias(name)
        for i, name in enumerate(REQUEST_COLUMNS)
    )
    return records_df.select("file_name", *request_cols)


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return unparseable files with their `finding`: 'rejected' for malformed JSON, otherwise 'unsupported'."""
    rejected_df = files_df.filter(_has_suffix(".json")).filter(
        _parse_json_objects().isNull()
    )
    return find_unsupported_files(files_df).unionByName(
        rejected_df.select("file_name", F.lit("rejected").alias("finding"))
    )


def find_unsupported_files(files_df: DataFrame) -> DataFrame:
    """Return files without a `.json` or `.csv` extension, with `finding` set to 'unsupported'."""
    unsupported_df = files_df.filter(~_has_suffix(".json") & ~_has_suffix(".csv"))
    return unsupported_df.select("file_name", F.lit("unsupported").alias("finding"))


def _has_suffix(suffix: str) -> Column:
    return F.lower("file_name").endswith(suffix)


def _parse_json_objects() -> Column:
    """Parse `file_text` as exactly one JSON array of objects, returning null for anything else.

    `from_json` accepts a single object and ignores trailing content. To reject both, the text is parsed as the first
    element of an outer array, and is considered complete only if the next element is a random sentinel.
    """
    sentinel = unique_name()
    wrapped = F.concat(
        F.lit("["), "file_text", F.lit(f',[{{"request_id":"{sentinel}"}}]]')
    )

    def extract_if_valid(outer_array: Column) -> Column:
        objects = F.get(outer_array, 0)
        is_complete = F.get(F.get(outer_array, 1), 0)["request_id"] == sentinel
        return F.when(
            is_complete & F.forall(objects, lambda entry: entry.isNotNull()), objects
        )

    parsed = F.from_json(wrapped, ArrayType(ArrayType(LANDING_SCHEMA)), _STRICT_JSON)
    return F.transform(F.array(parsed), extract_if_valid)[0]


def _parse_csv_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),")),
        unquote,
    )
