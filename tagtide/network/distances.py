"""Shortest-path distance from each hashtag to its nearest topic."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagtide.network.tag_sets import members, tag_sets
from tagtide.operators.hashtags import TOP_HASHTAGS, top_hashtags
from tagtide.plans.checkpoints import checkpoint, write_table
from tagtide.plans.joins import lookup_join


def nearest_topic_hashtags(posts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Return each non-null tag's nearest `topic` and its distance in `hops`. Tags in the same row are one hop apart.

    Ties go to the most frequent topic. Both columns are null if no topic is reachable.

    Runs a multi-source breadth-first search over tag sets rather than tag pairs. Sets are dropped once visited,
    so each iteration scans less data and visited tags do not need to be tracked.
    """
    topics = checkpoint(
        top_hashtags(posts, k)
        .where(col("hashtag").isNotNull())
        .select("hashtag", "rank")
    )
    unvisited = members(tag_sets(posts)).select("set_key", "hashtag")
    frontiers = [topics]
    while True:
        candidates = lookup_join(
            unvisited, frontiers[-1], "hashtag", "left"
        ).withColumn("offer", F.min("rank").over(Window.partitionBy("set_key")))
        remaining = checkpoint(
            candidates.where(col("rank").isNull()).drop("rank"), offers=count("offer")
        )
        unvisited = remaining.frame.where(col("offer").isNull()).drop("offer")
        if not remaining.metrics["offers"]:
            break
        discovered = remaining.frame.where(col("offer").isNotNull())
        frontiers.append(
            write_table(discovered.groupBy("hashtag").agg(F.min("offer").alias("rank")))
        )

    visited = reduce(
        DataFrame.unionByName,
        (
            tags.frame.withColumn("hops", lit(hops))
            for hops, tags in enumerate(frontiers)
        ),
    )
    labeled = lookup_join(
        visited, topics.select("rank", col("hashtag").alias("topic")), "rank"
    )
    return labeled.select("hashtag", "topic", "hops").unionByName(
        unvisited.select("hashtag").distinct(), allowMissingColumns=True
    )
