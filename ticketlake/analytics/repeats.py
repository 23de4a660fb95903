"""Repeat requests: those created soon after a similar one was completed, suggesting that the first fix failed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import blank_to_null
from ticketlake.functions.times import week_start
from ticketlake.operators.cleaning import get_current_requests
from ticketlake.operators.scd2 import START
from ticketlake.operators.sequences import as_of_join
from ticketlake.schemas import COMPLETED
from ticketlake.sources.scratch import materialize


def compute_repeat_rates(
    silver: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count total and repeat requests per order type and creation week.

    A request is a repeat if it was created at most `within` after the completion of another with the same requester
    and order type. An as-of join looks up only the latest prior completion, avoiding a pairwise self-join.
    """
    created_at = F.col("request_created_at")
    requests = materialize(
        get_current_requests(
            silver,
            "requested_by_name",
            "order_type",
            "request_created_at",
            "current_status",
            START,
        )
        .withColumns(
            {name: blank_to_null(name) for name in ("requested_by_name", "order_type")}
        )
        .dropna(subset=["requested_by_name", "order_type", "request_created_at"])
        .withColumn("need", F.to_json(F.array("requested_by_name", "order_type")))
    )
    completed = requests.filter(
        (F.col("current_status") == COMPLETED) & (F.col(START) >= created_at)
    )
    lookups = requests.withColumn("moment", created_at - F.lit(timedelta.resolution))
    return (
        as_of_join(
            lookups,
            completed.select("need", F.col(START).alias("moment")),
            "need",
            "moment",
        )
        .groupBy("order_type", week_start(created_at).alias("week_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(created_at - F.col("state.moment") <= F.lit(within)).alias(
                "repeat_requests"
            ),
        )
    )
