"""K-means clustering of countries by topic distribution."""

import json
from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    struct,
)

from tagtide.operators.hashtags import TOP_HASHTAGS
from tagtide.operators.topics import topic_list, with_topic
from tagtide.plans.checkpoints import checkpoint

Centroids = list[list[float]]

_SEED = 7
_DISTANCE_EPSILON = 1e-12


def cluster_countries(
    posts: DataFrame, num_clusters: int = 8, k: int = TOP_HASHTAGS
) -> DataFrame:
    """Run k-means on each country's shares of the `k` topics and return (country_code, row_count, cluster_id, distance).

    Each country is assigned to the cluster with the nearest mean, and no cluster is empty. Fewer than
    `num_clusters` clusters are returned only if there are fewer distinct topic distributions.
    """
    topics = topic_list(posts, k)
    row_count = count("*")
    shares = array(
        *(count_if(col("topic") == topic) / row_count for topic in topics)
    ).cast("array<double>")
    profiles = checkpoint(
        with_topic(posts.where(col("country_code").isNotNull()), topics)
        .groupBy("country_code")
        .agg(row_count.alias("row_count"), shares.alias("profile"))
    )
    centroids = [[0.0] * len(topics)]
    if profiles.rows > 1 and num_clusters > 1:
        model = KMeans(k=num_clusters, seed=_SEED).fit(
            profiles.frame.select(array_to_vector("profile").alias("features"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    if profiles.rows:
        centroids = _run_kmeans(profiles.frame, centroids, num_clusters)
    return _assign_clusters(profiles.frame, centroids).drop("profile")


def _run_kmeans(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Run Lloyd's algorithm to convergence, seeding each missing cluster with the country farthest from its centroid."""
    mean_profile = array(
        *(expr(f"avg(profile[{i}])") for i in range(len(centroids[0])))
    )
    farthest_in_cluster = F.max(struct("distance", "profile"))
    while True:
        summary = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster_id")
            .agg(mean_profile.alias("mean"), farthest_in_cluster.alias("misfit"))
        )
        cluster_stats = sorted(summary.collect())
        new_centroids = [cluster.mean for cluster in cluster_stats]
        has_converged = (
            len(new_centroids) == len(centroids)
            and max(map(dist, new_centroids, centroids)) <= _DISTANCE_EPSILON
        )
        farthest_point = max(cluster.misfit for cluster in cluster_stats)
        if (
            len(new_centroids) < num_clusters
            and farthest_point.distance > _DISTANCE_EPSILON
        ):
            new_centroids.append(farthest_point.profile)
        elif has_converged:
            return centroids
        centroids = new_centroids


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    distances_sql = """transform(centres, centre ->
        sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, square) -> sum + square)))"""
    min_distance = array_min("distances")
    return (
        profiles.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "ARRAY<ARRAY<DOUBLE>>")
        )
        .withColumn("distances", expr(distances_sql))
        .select(
            *profiles.columns,
            (array_position("distances", min_distance) - 1)
            .cast("int")
            .alias("cluster_id"),
            min_distance.alias("distance"),
        )
    )
