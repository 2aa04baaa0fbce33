"""Cluster operators by their daily generation profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from gridtally.functions.calendar import STANDARD_PERIODS_PER_DAY
from gridtally.functions.metrics import null_to_zero
from gridtally.learning.features import (
    FEATURE_DECIMALS,
    TRAINING_PARTITIONS,
    repartition_deterministically,
)
from gridtally.operators.regression import dot
from gridtally.session import run_concurrently
from gridtally.sources.schemas import NAME, PERIOD
from gridtally.sources.scratch import cached, materialize


def build_daily_profiles(generation: DataFrame) -> DataFrame:
    """Return each named operator's `profile`: the shares of its output in periods 1 to 48."""
    valid_rows = generation.where(
        isnotnull(NAME) & col(PERIOD).between(1, STANDARD_PERIODS_PER_DAY)
    )
    operator_totals = (
        valid_rows.groupBy(NAME, PERIOD)
        .agg(F.sum("quantity_mwh").alias("mwh"))
        .groupBy(NAME)
        .agg(
            map_from_entries(collect_list(struct(PERIOD, "mwh"))).alias("by_period"),
            F.sum("mwh").alias("total"),
        )
    )
    shares = transform(
        sequence(lit(1), lit(STANDARD_PERIODS_PER_DAY)),
        lambda period: null_to_zero(try_element_at("by_period", period)) / col("total"),
    )
    return operator_totals.select(NAME, shares.alias("profile"))


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = 4,
    n_init: int = 3,
    n_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Cluster profiles with k-means and compute each one's distance to its centroid.

    Keeps the best of `n_init` seeded runs. Cluster ids are ordered by peak period. Returns fewer
    than `n_clusters` clusters only if there are fewer distinct profiles.
    """
    rounded = transform("profile", lambda share: F.round(share, FEATURE_DECIMALS))
    points = materialize(profiles).withColumn("features", array_to_vector(rounded))
    n_distinct = points.agg(count_distinct(xxhash64(rounded))).first()[0]
    if n_distinct < 2:
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        train = repartition_deterministically(points, NAME, n_partitions).select(
            "features"
        )
        model = _fit_best_model(train, min(n_clusters, n_distinct), n_init)
        sort_keys = [
            (center.argmax(), center.tolist()) for center in model.clusterCenters()
        ]
        cluster_ids = lit([sorted(sort_keys).index(key) for key in sort_keys])
        assigned = model.transform(points).withColumn(
            "cluster_id", cluster_ids[col("prediction")]
        )

    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
    centroids = assigned.groupBy("cluster_id").agg(centroid.alias("mean"))
    diff = zip_with("profile", "mean", lambda share, mean_share: share - mean_share)
    # Broadcast the centroids, as there is only one row per cluster.
    with_centroids = assigned.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(
        NAME, "cluster_id", sqrt(dot(diff, diff)).alias("distance")
    )


def _fit_best_model(train: DataFrame, n_clusters: int, n_init: int) -> KMeansModel:
    estimators = [
        KMeans(k=n_clusters, seed=seed, initSteps=n_clusters, tol=1e-6, maxIter=1000)
        for seed in range(n_init)
    ]
    with cached(train):
        models = run_concurrently(
            train.sparkSession, *[partial(est.fit, train) for est in estimators]
        )
    return min(
        models, key=lambda model: round(model.summary.trainingCost, FEATURE_DECIMALS)
    )
