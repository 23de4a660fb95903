"""Extract recurring failure reasons from the comments of failed requests, without a predefined list.

An n-gram qualifies as a failure reason if it is frequent in failed requests and rare in completed ones. This excludes
greetings, pasted logs and the names of requested items, which appear in both. Each failed request is assigned to its
qualifying n-gram with the highest support, so differently worded comments that share a phrase form one theme. Ties
go to the n-gram whose shortest words are longest, as it tends to be the most informative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import words
from ticketlake.operators.cleaning import clean_column
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.latest import latest_per_key
from ticketlake.schemas import FAILED, FINISHED_STATUSES
from ticketlake.sources.scratch import materialize

PHRASE_WORDS = 3
NO_COMMENT_THEME = "(no comment)"
OTHER_THEME = "(other)"


def extract_failure_themes(
    bronze: DataFrame,
    min_share: float = 0.01,
    min_requests: int = 3,
    min_lift: float = 5,
) -> DataFrame:
    """Return `failed_requests`, their `share` of the department total and an `example_comment` per department and `theme`.

    A theme's phrase must appear in at least `min_requests` and `min_share` of the failed requests, and at `min_lift`
    or more times its rate among completed requests. Each request that ever failed is counted once.
    """
    comments = materialize(_get_closing_comments(bronze))
    failed_count, completed_count = comments.agg(
        F.count_if("failed"), F.count_if(~F.col("failed"))
    ).first()
    failure_phrases = (
        comments.select("failed", F.explode(_distinct_ngrams()).alias("phrase"))
        .groupBy("phrase")
        .agg(
            F.count_if("failed").alias("support"),
            F.count_if(~F.col("failed")).alias("elsewhere"),
        )
        .filter(F.col("support") >= max(min_requests, min_share * failed_count))
        .filter(
            F.col("support") / max(failed_count, 1)
            >= min_lift * F.col("elsewhere") / max(completed_count, 1)
        )
        .withColumn(
            "word_lengths", F.sort_array(F.transform(F.split("phrase", " "), F.length))
        )
    )
    candidates = comments.filter("failed").select(
        "request_id", F.explode(_distinct_ngrams()).alias("phrase")
    )
    matches = null_safe_join(candidates, failure_phrases, ["phrase"]).select(
        "request_id", "support", "word_lengths", "phrase"
    )
    fallback_theme = F.when(F.size("words") == 0, NO_COMMENT_THEME).otherwise(
        OTHER_THEME
    )
    themes = (
        comments.filter("failed")
        .join(latest_per_key(matches, ["request_id"]), "request_id", "left")
        .groupBy("department", F.coalesce("phrase", fallback_theme).alias("theme"))
        .agg(
            F.count("*").alias("failed_requests"),
            F.min(F.struct(F.length("comment"), "comment"))["comment"].alias(
                "example_comment"
            ),
        )
    )
    department_totals = themes.groupBy("department").agg(
        F.sum("failed_requests").alias("total")
    )
    share = F.col("failed_requests") / F.col("total")
    return null_safe_join(themes, department_totals, ["department"]).select(
        "department",
        "theme",
        "failed_requests",
        share.alias("share"),
        "example_comment",
    )


def _get_closing_comments(bronze: DataFrame) -> DataFrame:
    """Return the latest update per request and terminal status, preferring updates that have a comment."""
    comment = F.trim("latest_comment")
    terminal_updates = bronze.select(
        *map(clean_column, ("request_id", "current_status")),
        F.coalesce(comment != "", F.lit(False)).alias("has_comment"),
        "last_updated_at",
        clean_column("department"),
        comment.alias("comment"),
    ).filter(
        F.col("request_id").isNotNull()
        & F.col("current_status").isin(*FINISHED_STATUSES)
    )
    return latest_per_key(terminal_updates, ["request_id", "current_status"]).select(
        "request_id",
        "department",
        "comment",
        (F.col("current_status") == FAILED).alias("failed"),
        words("comment").alias("words"),
    )


def _distinct_ngrams() -> Column:
    """Return the distinct n-grams of length `PHRASE_WORDS` from the `words` column."""
    start_tokens = F.slice(
        "words", 1, F.greatest(F.size("words") - PHRASE_WORDS + 1, F.lit(0))
    )
    ngrams = F.transform(
        start_tokens,
        lambda _, i: F.array_join(F.slice("words", i + 1, PHRASE_WORDS), " "),
    )
    return F.array_distinct(ngrams)
