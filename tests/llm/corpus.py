"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from ticketlake.sources.datasets import dataset_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest",
    "file",
    "row",
    "score",
    "block",
    "shard",
    "kept",
    "start",
    "anchor",
    "bucket",
    "content",
    "rank",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "o\tn e",
    "12 34 !?",
    "É é İ \U0001f600 x\x00y",
    "a a a " * 70,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words with a Zipf-like distribution, heavily skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_on_whitespace((text or "").encode().lower().decode())


def make_df(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns named like the operators' internal columns."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in column_types
    }
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).withColumns(extra_columns)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id="int64", text="string")


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(dataset_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(
    output_dir: Path, texts: list[str | None], benchmark_items: list[str | None]
) -> str:
    """Write `texts` to the documents and pages tables and `benchmark_items` to benchmark. Return the directory."""
    ids = pa.array(range(len(texts)), pa.int64())
    text_array = pa.array(texts, pa.string())
    labels = pa.array(
        [None if i % 9 == 8 else "en" for i in range(len(texts))], pa.string()
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": text_array,
            "lang": labels,
            **dict.fromkeys(CONFLICTING_COLUMNS, labels),
        },
        "pages": {
            "page_id": ids,
            "url": labels,
            "html": text_array,
            **dict.fromkeys(CONFLICTING_COLUMNS, labels),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for table_name, columns in tables.items():
        pq.write_table(pa.table(columns), dataset_path(str(output_dir), table_name))
    return str(output_dir)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(dataset_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(
            list(map(tuple, actual_df.collect())), expected.fetchall(), data_dir
        )
