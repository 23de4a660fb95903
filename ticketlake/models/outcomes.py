"""Predict whether a new request will fail and how long it will take.

Both models are linear in order type, requester, location, department and creation time. Feature hashing keeps the
model size fixed as the number of requesters grows. L2 regularization shrinks the coefficients of rare values towards
zero, and unseen or null values contribute nothing.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.analytics.lifecycle import first_finished_at
from ticketlake.functions.text import is_blank
from ticketlake.functions.times import day_of, hours_between, time_literal
from ticketlake.models.scored import ModelResult, log_model_result
from ticketlake.operators.cleaning import UPDATE_ORDER, clean_updates
from ticketlake.schemas import COMPLETED, FAILED
from ticketlake.sources.scratch import materialize

FEATURE_COLUMNS = ("order_type", "requested_by_name", "location", "department")
NUM_HASHED_FEATURES = 2**16

# Train until the loss converges, with effectively no iteration limit.
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-6}

# L2 regularization strength, relative to the loss of a single training example.
FAILURE_PENALTY = 4.0
DURATION_PENALTY = 10.0


def build_request_facts(bronze: DataFrame) -> DataFrame:
    """Build one row of features and labels (`failed`, `actual_hours`) per request that has a creation time.

    Each feature is the minimum hash of the request's values rather than the hash of the first or last, so statuses
    and update times cannot leak into predictions. Unlike strings, hashes can be aggregated without a sort.
    """
    status = F.col("current_status")
    duration_hours = hours_between("created_at", "finished_at")
    return (
        clean_updates(bronze, "request_created_at", *UPDATE_ORDER, *FEATURE_COLUMNS)
        .groupBy("request_id")
        .agg(
            F.min("request_created_at").alias("created_at"),
            first_finished_at().alias("finished_at"),
            F.max(
                F.when(status == FAILED, True).when(status == COMPLETED, False)
            ).alias("failed"),
            *(
                F.min(F.when(~is_blank(name), F.hash(F.lower(F.trim(name))))).alias(
                    name
                )
                for name in FEATURE_COLUMNS
            ),
        )
        .filter(F.col("created_at").isNotNull())
        .withColumn("actual_hours", F.when(duration_hours >= 0, duration_hours))
        .drop("finished_at")
    )


def predict_failures(bronze: DataFrame, train_before: datetime) -> ModelResult:
    """Predict `failure_probability` for requests created at or after `train_before`, using logistic regression."""
    train_df, test_df = _train_test_split(bronze, train_before)
    label = F.col("failed").cast("double")
    labeled_train_df = train_df.select("features", label.alias("label")).filter(
        F.col("label").isNotNull()
    )
    train_count, failure_rate = labeled_train_df.agg(
        F.count("*"), F.avg("label")
    ).first()
    if train_count and 0 < failure_rate < 1:
        estimator = LogisticRegression(
            regParam=FAILURE_PENALTY / train_count,
            standardization=False,
            **_CONVERGENCE_PARAMS,
        )
        test_df = estimator.fit(labeled_train_df).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(failure_rate if train_count else 0.5)
    predictions = test_df.select(
        "request_id", "failed", probability.alias("failure_probability")
    )
    labeled_predictions = predictions.withColumn("label", label).filter(
        F.col("label").isNotNull()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    auc = (
        None
        if labeled_predictions.isEmpty()
        else evaluator.evaluate(labeled_predictions)
    )
    return log_model_result("Failure model", predictions, {"area_under_roc": auc})


def predict_durations(bronze: DataFrame, train_before: datetime) -> ModelResult:
    """Return `predicted_hours` for requests created at or after `train_before`, via ridge regression on ln(1 + hours).

    The metrics are the log-scale mean absolute errors of the model and of a baseline that predicts the training median.
    """
    train_df, test_df = _train_test_split(bronze, train_before)
    label = F.log1p("actual_hours")
    labeled_train_df = train_df.select("features", label.alias("label")).filter(
        F.col("label").isNotNull()
    )
    train_count, median = labeled_train_df.agg(
        F.count("*"), F.percentile_approx("label", 0.5)
    ).first()
    if train_count:
        estimator = LinearRegression(
            regParam=DURATION_PENALTY / train_count,
            standardization=False,
            solver="l-bfgs",
            **_CONVERGENCE_PARAMS,
        )
        test_df = estimator.fit(labeled_train_df).transform(test_df)
        predicted_hours = F.greatest(F.expm1("prediction"), F.lit(0.0))
    else:
        predicted_hours = F.lit(0.0)
    predictions = test_df.select(
        "request_id", "actual_hours", predicted_hours.alias("predicted_hours")
    )
    errors = predictions.agg(
        F.avg(F.abs(label - F.log1p("predicted_hours"))).alias("model_error"),
        F.avg(F.abs(label - F.lit(median))).alias("median_error"),
    )
    return log_model_result("Duration model", predictions, errors.first().asDict())


def _train_test_split(
    bronze: DataFrame, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build request facts with hashed `features` and split into train (created before `train_before`) and test sets."""
    time_features = {
        "weekday": F.weekday(day_of("created_at")),
        "quarter_of_day": F.floor(F.hour("created_at") / 6),
    }
    input_cols = [*FEATURE_COLUMNS, *time_features]
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    facts = hasher.transform(
        materialize(build_request_facts(bronze)).withColumns(time_features)
    )
    is_training = F.col("created_at") < time_literal(train_before)
    return facts.filter(is_training), facts.filter(~is_training)
