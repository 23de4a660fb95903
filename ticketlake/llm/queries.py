"""Queries that run each operator on a full table in a data directory, returning digests instead of output text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import utc_now
from ticketlake.llm.chat import format_conversations, parse_turns, extract_loss_text
from ticketlake.llm.decontamination import find_leaks, parse_benchmark_items
from ticketlake.llm.exact_dedup import deduplicate_files
from ticketlake.llm.katz import train_and_score
from ticketlake.llm.language import identify_languages, train_language_model
from ticketlake.llm.near_dedup import SimilarityConfig, find_near_duplicate_components
from ticketlake.llm.packing import pack_pieces
from ticketlake.llm.personal_data import find_personal_data
from ticketlake.llm.staging import stored
from ticketlake.llm.substrings import remove_repeated_windows
from ticketlake.llm.tokenizing import tokenize_into_pieces
from ticketlake.llm.warc import read_archives, write_archives
from ticketlake.sources.datasets import dataset_path
from ticketlake.sources.scratch import create_scratch_folder

# PII types that have a fixed syntax and need no context keyword.
BASE_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `conversations` table from a data directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold out of `num_folds` that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six sevenths of the documents."""
    model, scores = train_and_score(
        read_table(spark, data_dir, "documents"), ~held_out(7)
    )
    return scores.select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations in an event log, then hash the turns and the loss text parsed back from each.

    Digests of separate parts cannot be combined, so conversations are rendered without splitting.
    """
    parsed = format_conversations(events, turns_per_part=None).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and best match scores."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        documents, parse_benchmark_items(read_table(spark, data_dir, "benchmark"))
    )
    score_cols = ["bm25", "question_overlap", "answer_overlap"]
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max(F.struct(*score_cols)).alias("best")
    )
    report = (
        documents.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, "n_items")
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")), carried="ids_crc32"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, resolving each revisit record to its original response."""
    folder = f"{create_scratch_folder(spark)}/archives"
    write_archives(
        read_table(spark, data_dir, "pages"), folder, utc_now(), gzipped=True
    )
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    source = F.coalesce("refers_to", "record_id").alias("source")
    records = stored(
        read_archives(spark, folder).select(
            "page_id", "record_type", source, size, "payload_digest"
        )
    )
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    resolved = records.select("page_id", "record_type", "source").join(
        responses.distinct(), "source", "left"
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("original"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that also occur in an earlier document, and return word counts and a text digest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    groups = deduplicate_files(
        spark, dataset_path(data_dir, "documents"), str(create_scratch_folder(spark))
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their two-word shingles."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the base types, and a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
