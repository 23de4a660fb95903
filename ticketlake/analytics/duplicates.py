"""Reports on requests that are marked as duplicates in their comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.cleaning import get_timestamped_updates
from ticketlake.operators.graphs import connected_components
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.sequences import as_of_join
from ticketlake.sources.scratch import materialize

# Comments reference the original request with text such as "duplicate of REQ123".
ID_PREFIX = "REQ"
DUPLICATE_MENTION_PATTERN = rf"(?i:duplicate of )({ID_PREFIX}[0-9]+)"


def extract_duplicate_links(bronze: DataFrame) -> DataFrame:
    """Return one timestamped edge per mention, from the duplicate request (`source`) to the original (`target`)."""
    mentioned_ids = F.regexp_extract_all(
        "latest_comment", F.lit(DUPLICATE_MENTION_PATTERN)
    )
    return (
        bronze.filter(F.col("latest_comment").contains(ID_PREFIX))
        .select(
            F.trim("request_id").alias("source"),
            F.explode(mentioned_ids).alias("target"),
            "last_updated_at",
        )
        .filter(F.col("source") != "")
    )


def find_duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Label each linked request with the minimum request ID and the size of its connected component."""
    members = connected_components(extract_duplicate_links(bronze)).toDF(
        "request_id", "group_id"
    )
    return null_safe_join(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )


def get_original_statuses(bronze: DataFrame) -> DataFrame:
    """For each (duplicate, original) pair, return the original's status as of when the duplicate was first marked.

    If the original had already finished, nobody is working on the duplicate request. The status is null if bronze
    has no status for the original at or before that time.
    """
    first_mentions = (
        extract_duplicate_links(bronze)
        .filter(
            (F.col("source") != F.col("target")) & F.col("last_updated_at").isNotNull()
        )
        .groupBy("source", F.col("target").alias("request_id"))
        .agg(F.min("last_updated_at").alias("last_updated_at"))
    )
    statuses = get_timestamped_updates(bronze, "current_status").dropna()
    return as_of_join(
        materialize(first_mentions), statuses, "request_id", "last_updated_at"
    ).select(
        F.col("source").alias("request_id"),
        F.col("request_id").alias("original_id"),
        F.col("last_updated_at").alias("marked_at"),
        F.col("state.current_status").alias("original_status"),
        F.col("state.last_updated_at").alias("original_updated_at"),
    )
