"""Cluster budgets by their monthly phasing over the year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    element_at,
    lit,
    sqrt,
)

from budgetweave.functions.money import safe_divide, sum_or_zero, sum_if
from budgetweave.functions.months import MONTHS
from budgetweave.operators.units import UNIT_GROUP_MONTH_KEYS, UNIT_GROUP_KEYS
from budgetweave.sources.workspace import cached, materialize


def build_phasing_profiles(budget: DataFrame, min_months: int = 6) -> DataFrame:
    """Return each unit-group pair's total ``budget`` and its ``profile`` of twelve monthly shares.

    Only pairs with at least ``min_months`` positive months and no negative months are included.
    """
    shares = [
        safe_divide(sum_if(col("month_num") == m, "planned"), sum_or_zero("planned"))
        for m in MONTHS
    ]
    is_eligible = (count_if(col("planned") > 0) >= min_months) & (F.min("planned") >= 0)
    return (
        budget.groupBy(*UNIT_GROUP_MONTH_KEYS)
        .agg(F.sum("amount").alias("planned"))
        .groupBy(*UNIT_GROUP_KEYS)
        .agg(
            sum_or_zero("planned").alias("budget"),
            array(*shares).alias("profile"),
            is_eligible.alias("is_spread"),
        )
        .filter(col("is_spread"))
        .drop("is_spread")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Replace ``profile`` with a ``cluster_id`` and the ``distance`` to that cluster's centroid.

    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` runs is kept.
    """
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        # Unlike the default solver, the row solver handles fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters, maxIter=30, solver="row", predictionCol="cluster_id"
        )
        with cached(points.select("features")) as features:
            models = [kmeans.setSeed(seed).fit(features) for seed in range(num_runs)]
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    mean_profile = array(*(avg(element_at("profile", month)) for month in MONTHS))
    centroids = broadcast(
        assigned.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    )
    squared_diffs = [
        (element_at("profile", m) - element_at("mean", m)) ** 2 for m in MONTHS
    ]
    return assigned.join(centroids, "cluster_id").select(
        *UNIT_GROUP_KEYS,
        "budget",
        "cluster_id",
        sqrt(sum(squared_diffs)).alias("distance")
    )
