"""Cluster owners by the status distribution of their current requests."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.schemas import COMPLETED, FAILED, PENDING
from ticketlake.session import map_in_parallel
from ticketlake.sources.scratch import materialize

SHARE_COLUMN_STATUSES = {
    "pending_share": PENDING,
    "completed_share": COMPLETED,
    "failed_share": FAILED,
}

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)


class WorkloadProfiles(NamedTuple):
    """Clustering result: each owner's status shares and `profile`, and each profile's centroid and owner count."""

    owners: DataFrame
    centres: DataFrame


def compute_status_shares(silver: DataFrame) -> DataFrame:
    """Count each owner's current rows and compute the shares that are pending, completed and failed."""
    current_status = F.col("current_status")
    shares = (
        (F.count_if(current_status == status) / F.count("*")).alias(name)
        for name, status in SHARE_COLUMN_STATUSES.items()
    )
    assigned_requests = silver.filter(
        F.col("is_current") & (F.col("owner_email") != "")
    )
    return assigned_requests.groupBy("owner_email").agg(
        F.count("*").alias("total_requests"), *shares
    )


def cluster_workloads(silver: DataFrame, num_clusters: int = 4) -> WorkloadProfiles:
    """Cluster owners by their status shares using k-means, weighting all owners equally."""
    shares = materialize(compute_status_shares(silver))
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMN_STATUSES), outputCol="features"
    ).transform(shares)

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_clusters, seed=seed, tol=1e-3, solver="row", predictionCol="profile"
        ).fit(features_df)

    if shares.isEmpty():
        owners = shares.withColumn("profile", F.lit(0))
    else:
        best_model = min(
            map_in_parallel(silver.sparkSession, fit_kmeans, SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
        owners = best_model.transform(features_df).drop("features")
    centroids = owners.groupBy("profile").agg(
        F.count("*").alias("owners"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMN_STATUSES)
    )
    return WorkloadProfiles(owners, centroids)
