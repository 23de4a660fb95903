"""Reports on request handoffs between owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.cleaning import get_updates_with_owner
from ticketlake.operators.graphs import page_rank
from ticketlake.operators.sequences import deduplicate_consecutive


def extract_handoffs(bronze: DataFrame) -> DataFrame:
    """Return one row per change of a request's owner, with its timestamp and whether the next handoff reversed it.

    Ties between updates with the same timestamp are broken by taking the maximum `owner_email`.
    """
    return (
        deduplicate_consecutive(
            get_updates_with_owner(bronze),
            "request_id",
            "last_updated_at",
            "owner_email",
            greatest_per_time=True,
        )
        .filter(F.col("previous_value").isNotNull())
        .select(
            "request_id",
            F.col("previous_value").alias("from_owner"),
            F.col("owner_email").alias("to_owner"),
            F.col("last_updated_at").alias("handoff_at"),
            F.col("next.owner_email")
            .eqNullSafe(F.col("previous_value"))
            .alias("handed_back"),
        )
    )


def aggregate_handoff_pairs(bronze: DataFrame) -> DataFrame:
    """Count handoffs, distinct requests and handbacks per (from, to) owner pair, with the latest handoff time."""
    return (
        extract_handoffs(bronze)
        .groupBy("from_owner", "to_owner")
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("request_id").alias("requests"),
            F.count_if("handed_back").alias("handed_back"),
            F.max("handoff_at").alias("last_handoff_at"),
        )
    )


def rank_owners(bronze: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each owner's incoming and outgoing handoff counts and PageRank `score` in the handoff graph."""
    edges = (
        extract_handoffs(bronze)
        .groupBy("from_owner", "to_owner")
        .count()
        .toDF("source", "target", "weight")
    )
    column_mapping = {
        "node": "owner_email",
        "weight_in": "handoffs_in",
        "weight_out": "handoffs_out",
    }
    return page_rank(edges, iterations).withColumnsRenamed(column_mapping)
