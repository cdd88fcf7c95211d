"""Cluster posters into roles using k-means on their question, answer and received vote counts."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.facts import filter_by_users
from tallyweek.operators.weekly import POST_METRICS, VOTE_METRICS, activity_metrics
from tallyweek.runtime.scratch import materialize, materialize_counted

ROLE_COUNT = 5
ROLE_METRICS = (*POST_METRICS, *VOTE_METRICS)

# Minimum fraction of users who must be at least as close to their own cluster's mean as to any other.
MIN_STABLE_FRACTION = 0.98

_INITIAL_TOLERANCE = 5e-3
_UNLIMITED_ITERATIONS = 2**31 - 1


def user_roles(
    established_users: DataFrame,
    posts: DataFrame,
    events: DataFrame,
    role_count: int = ROLE_COUNT,
    seed: int = 0,
) -> tuple[DataFrame, dict]:
    """Return (user_id, features, cluster_id) per poster, with ln(1 + count) of each of ``ROLE_METRICS`` as features.

    Clusters are numbered from least to most active. K-means runs to convergence and is refitted with a
    tighter tolerance until enough assignments are stable. Convergence metrics are also returned.
    """
    user_totals = filter_by_users(
        activity_metrics(posts, events, by=["user_id"]).filter("posts > 0"),
        established_users,
    )
    features_sql = ", ".join(f"log1p({metric})" for metric in ROLE_METRICS)
    user_features = materialize(
        user_totals.selectExpr("user_id", f"array({features_sql}) AS features")
    )
    for attempt in count():
        tolerance = _INITIAL_TOLERANCE / 10**attempt
        centers, iterations = _fit_cluster_centers(
            user_features, role_count, seed, tolerance
        )
        roles = user_features.withColumn(
            "cluster_id", _nearest_cluster(sorted(centers, key=sum))
        )
        means = [
            role.mean_features
            for role in role_summary(roles).orderBy("cluster_id").take(role_count)
        ]
        stable_fraction = roles.select(
            F.avg((_nearest_cluster(means) == F.col("cluster_id")).cast("int"))
        ).first()[0]
        if stable_fraction is None or stable_fraction >= MIN_STABLE_FRACTION:
            return roles, {
                "converged_after": iterations,
                "tolerance": tolerance,
                "settled_share": stable_fraction,
            }


def role_summary(roles: DataFrame) -> DataFrame:
    """Return each cluster's size and mean feature vector."""
    means_sql = ", ".join(
        f"avg(features[{index}])" for index in range(len(ROLE_METRICS))
    )
    return roles.groupBy("cluster_id").agg(
        F.expr("count(*) AS size"), F.expr(f"array({means_sql}) AS mean_features")
    )


def _nearest_cluster(centers: list[list[float]]) -> Column:
    distances = (
        " + ".join(
            f"pow(features[{index}] - {value!r}D, 2)"
            for index, value in enumerate(center)
        )
        for center in centers
    )
    distance_structs = [
        f"struct({distance} AS distance, {cluster_id} AS number)"
        for cluster_id, distance in enumerate(distances)
    ]
    return (
        F.expr(f"array_min(array({', '.join(distance_structs)})).number")
        if centers
        else F.lit(0)
    )


def _fit_cluster_centers(
    user_features: DataFrame, role_count: int, initial_seed: int, tolerance: float
) -> tuple[list[list[float]], int]:
    """Fit k-means on distinct feature vectors weighted by user count. Retry with a new seed if a cluster is empty."""
    points, point_count = materialize_counted(user_features.groupBy("features").count())
    if point_count <= role_count:
        return [point.features for point in points.take(role_count)], 0
    vectors = points.withColumn("features", array_to_vector(F.col("features")))
    for seed in count(initial_seed):
        model = KMeans(
            k=role_count,
            seed=seed,
            weightCol="count",
            maxIter=_UNLIMITED_ITERATIONS,
            tol=tolerance,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == role_count:
            return [
                center.tolist() for center in model.clusterCenters()
            ], model.summary.numIter
