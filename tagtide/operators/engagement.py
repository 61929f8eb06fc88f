"""Retweet and reply metrics by topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, shiftright, when

from tagtide.functions.numbers import total
from tagtide.functions.times import week_of
from tagtide.operators.posts import timed_posts
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.ranking import top_k_per_group

PERCENTILES = {"median_retweets": 50, "p99_retweets": 99}

_BUCKET_BITS = 16


def topic_engagement(
    topic_posts: DataFrame, percentiles: Mapping[str, int] = PERCENTILES
) -> DataFrame:
    """Compute row, retweet and reply totals and exact nearest-rank retweet percentiles per topic.

    Percentiles are derived from a histogram. Cumulative counts are computed within buckets of 65,536 values
    and across the bucket totals, so no single task has to sort an entire topic.
    """
    histogram = checkpoint(
        topic_posts.groupBy("topic", "retweet_count")
        .agg(
            count("*").alias("rows"),
            count("retweet_count").alias("rated"),
            total("reply_count").alias("replies"),
        )
        .withColumn("band", coalesce(shiftright("retweet_count", _BUCKET_BITS), lit(0)))
    ).frame
    non_null_count = F.sum("rated")
    topic_window = Window.partitionBy("topic")
    buckets = (
        histogram.groupBy("topic", "band")
        .agg(non_null_count.alias("rated"))
        .select(
            "topic",
            "band",
            (non_null_count.over(topic_window.orderBy("band")) - col("rated")).alias(
                "rated_below"
            ),
            non_null_count.over(topic_window).alias("rated_in_topic"),
        )
    )
    running_count = col("rated_below") + non_null_count.over(
        Window.partitionBy("topic", "band").orderBy("retweet_count")
    )
    cumulative_counts = histogram.join(
        buckets.hint("merge"), ["topic", "band"]
    ).withColumn("last_place", running_count)
    retweets = col("retweet_count")
    return cumulative_counts.groupBy("topic").agg(
        F.sum("rows").alias("row_count"),
        total(retweets * col("rows")).alias("retweets"),
        F.sum("replies").alias("replies"),
        *(
            F.min(
                when(
                    100 * col("last_place") >= percent * col("rated_in_topic"), retweets
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def weekly_topic_top_posts(topic_posts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` post ids by retweets per week and topic, each with the text of its most retweeted version.

    Posts are ranked without their text, which is fetched in a second scan to keep it out of the sort.
    """
    valid_posts = topic_posts.where(
        col("id").isNotNull() & col("retweet_count").isNotNull()
    )
    weekly_posts = timed_posts(valid_posts).withColumn(
        "week_start", week_of("post_time")
    )
    max_retweets = weekly_posts.groupBy("week_start", "topic", "id").agg(
        F.max("retweet_count").alias("retweet_count")
    )
    top_posts = checkpoint(
        top_k_per_group(
            max_retweets, ["week_start", "topic"], [desc("retweet_count"), "id"], k
        ),
        fewest_reposts=F.min("retweet_count"),
    )
    candidates = valid_posts.where(
        col("retweet_count") >= lit(top_posts.metrics["fewest_reposts"])
    )
    return (
        timed_posts(
            lookup_join(candidates, top_posts, ["topic", "id", "retweet_count"])
        )
        .where(col("week_start") == week_of("post_time"))
        .groupBy("week_start", "topic", "rank", "id", "retweet_count")
        .agg(F.min("text").alias("text"))
    )
