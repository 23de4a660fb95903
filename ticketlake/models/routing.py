"""Route requests to departments based on order type, location and comment tokens."""

import math
from datetime import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import blank_to_null, words
from ticketlake.functions.times import parse_timestamp, time_literal
from ticketlake.functions.totals import sum_of
from ticketlake.models.scored import ModelResult, log_model_result
from ticketlake.operators.joins import null_safe_join
from ticketlake.sources.scratch import materialize

SMOOTHING = 0.3
# Confidence level of the G-test used to select discriminative terms.
CONFIDENCE = 0.95


def predict_departments(source: DataFrame, train_before: datetime) -> ModelResult:
    """Return `predicted_department` for rows created at or after `train_before` and earlier rows with no department.

    The model is naive Bayes restricted to discriminative terms, since other terms would only add noise.
    """
    categorical_terms = [
        F.concat_ws(":", F.lit(name), F.lower(F.trim(name)))
        for name in ("orderType", "location")
    ]
    requests = source.select(
        "request_id",
        blank_to_null("department").alias("department"),
        parse_timestamp("request_created_at").alias("created_at"),
        F.array_union(F.array(*categorical_terms), words("latest_comment")).alias(
            "terms"
        ),
    ).filter(F.col("created_at").isNotNull())
    is_training = (F.col("created_at") < time_literal(train_before)) & F.col(
        "department"
    ).isNotNull()
    classified = _classify_requests(
        requests.filter(~is_training), training=requests.filter(is_training)
    )
    predictions = materialize(
        classified.select("request_id", "department", "predicted_department")
    )
    is_correct = (F.col("department") == F.col("predicted_department")).cast("double")
    return log_model_result(
        "Routing model",
        predictions,
        predictions.agg(F.avg(is_correct).alias("accuracy")).first().asDict(),
    )


def _classify_requests(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Predict the department with the highest log prior plus term weights, without collecting the vocabulary."""
    class_counts = dict(sorted(training.groupBy("department").count().collect()))
    if len(class_counts) < 2:
        return requests.withColumn(
            "predicted_department", F.lit(next(iter(class_counts), None)).cast("string")
        )
    indexed = materialize(requests.withColumn("row", F.monotonically_increasing_id()))
    weighted_terms = null_safe_join(
        indexed.select("row", F.explode("terms").alias("term")),
        _weights(training, class_counts),
        ["term"],
    )
    log_likelihoods = F.array(
        *(F.sum(F.col("weights")[i]) for i in range(len(class_counts)))
    )
    scores = (
        F.struct(
            math.log(class_count) + F.coalesce(F.col("sums")[i], F.lit(0)),
            F.lit(department).alias("name"),
        )
        for i, (department, class_count) in enumerate(class_counts.items())
    )
    scored = indexed.join(
        weighted_terms.groupBy("row").agg(log_likelihoods.alias("sums")), "row", "left"
    )
    return scored.withColumn(
        "predicted_department", F.array_max(F.array(*scores))["name"]
    )


def _weights(training: DataFrame, class_counts: dict[str, int]) -> DataFrame:
    """Select discriminative terms and compute their `weights`: smoothed log-likelihoods per department."""
    by_term = training.select("department", F.explode("terms").alias("term")).groupBy(
        "term"
    )
    term_counts = F.array(
        *(F.count_if(F.col("department") == department) for department in class_counts)
    )
    vocabulary = materialize(
        by_term.agg(term_counts.alias("counts")).filter(
            _is_discriminative(F.col("counts"), list(class_counts.values()))
        )
    )
    *totals, vocab_size = vocabulary.agg(
        *(sum_of(F.col("counts")[i]) for i in range(len(class_counts))), F.count("*")
    ).first()
    smoothed_totals = F.lit([total + SMOOTHING * vocab_size for total in totals])
    weights = F.zip_with(
        "counts",
        smoothed_totals,
        lambda count, total: F.log((count + SMOOTHING) / total),
    )
    return vocabulary.select("term", weights.alias("weights"))


def _is_discriminative(term_counts: Column, class_counts: list[int]) -> Column:
    """Use a G-test to check whether a term's distribution over departments differs from that of all requests."""
    term_rate = F.aggregate(term_counts, F.lit(0.0), lambda acc, x: acc + x) / sum(
        class_counts
    )
    contributions = F.zip_with(
        term_counts,
        F.lit(class_counts),
        lambda count, class_count: count
        * F.log(F.greatest(count, F.lit(1)) / class_count),
    )
    g_statistic = 2 * (
        F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
        - sum(class_counts) * term_rate * F.log(term_rate)
    )
    # Wilson-Hilferty approximation of the chi-squared critical value.
    dof = len(class_counts) - 1
    cube_root = NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof))).inv_cdf(
        CONFIDENCE
    )
    return g_statistic > dof * cube_root**3
