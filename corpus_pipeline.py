"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the data directory. Stage output is
materialized as Parquet on shared storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.decontamination import find_leaks, parse_benchmark_items
from ticketlake.llm.exact_dedup import drop_exact_duplicates
from ticketlake.llm.language import has_letter, identify_languages, train_language_model
from ticketlake.llm.near_dedup import find_near_duplicate_components
from ticketlake.llm.packing import pack_pieces
from ticketlake.llm.queries import read_table
from ticketlake.llm.staging import Workspace, stored, exclude_doc_ids
from ticketlake.llm.tokenizing import tokenize_into_pieces

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    Texts with no letters are always dropped; if no text is labeled, that is the only text filter. Rows with a null
    `doc_id` are also dropped, since downstream stages cannot reference them.
    """
    model = train_language_model(docs)
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if not model.languages:
        return docs_with_id.filter(has_letter())
    return exclude_doc_ids(
        docs_with_id,
        identify_languages(docs_with_id, model).filter(
            F.col("score") < MIN_LANGUAGE_SCORE
        ),
    )


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest variant and one copy of any duplicate row."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return exclude_doc_ids(
        docs, find_near_duplicate_components(docs).filter("NOT kept")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table. Nothing is dropped if the table is empty."""
    return exclude_doc_ids(
        docs,
        find_leaks(docs, parse_benchmark_items(read_table(spark, sf_dir, "benchmark"))),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence and offset within that sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_first_near_copies),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return stored(final_stage(spark, docs, sf_dir))
