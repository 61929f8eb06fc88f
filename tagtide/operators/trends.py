"""Hashtag trends over time. Null tags are ignored.

Occurrences are pre-aggregated by hour or country before any window function to limit skew. Even a tag on
a third of all posts sends at most one row per hour or country to its task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    row_number,
    unix_seconds,
)

from tagtide.functions.times import HOUR_SECONDS, hour_of
from tagtide.operators.hashtags import count_named_hashtags
from tagtide.operators.posts import located_posts, timed_posts

SESSION_GAP_SECONDS = HOUR_SECONDS


def hashtag_bursts(
    posts: DataFrame, min_count: int = 3, factor: int = 5, prior_hours: int = 24
) -> DataFrame:
    """Find hours in which a tag's count exceeds `factor` times its hourly average over the preceding `prior_hours`."""
    lookback = (
        Window.partitionBy("hashtag")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-prior_hours * HOUR_SECONDS, -HOUR_SECONDS)
    )
    count = col("count")
    return (
        count_named_hashtags(
            timed_posts(posts), hour_of("post_time").alias("hour_start")
        )
        .select(
            "hashtag",
            "hour_start",
            count,
            coalesce(F.sum(count).over(lookback), lit(0)).alias("prior_count"),
        )
        .where(
            (count >= min_count) & (prior_hours * count > factor * col("prior_count"))
        )
    )


def hashtag_spread(posts: DataFrame) -> DataFrame:
    """For tags used in multiple countries, return each country's first-seen time and its lag behind the earliest."""
    first_seen = (
        _explode_hashtags(located_posts(posts))
        .groupBy("hashtag", "country_code")
        .agg(F.min("post_time").alias("first_time"), F.count("*").alias("count"))
    )
    tag_window = Window.partitionBy("hashtag").orderBy("first_time", "country_code")
    unbounded_window = tag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_seen_seconds = unix_seconds("first_time")
    spread = first_seen.select(
        "hashtag",
        "country_code",
        row_number().over(tag_window).alias("arrival"),
        "first_time",
        (first_seen_seconds - F.min(first_seen_seconds).over(unbounded_window)).alias(
            "lag_seconds"
        ),
        "count",
        F.count("*").over(unbounded_window).alias("countries"),
    )
    return spread.where(col("countries") > 1).drop("countries")


def activity_spans(
    posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Bucket tag occurrences into spans too short to contain a session gap: (hashtag, first_time, last_time, count)."""
    return (
        _explode_hashtags(timed_posts(posts))
        .groupBy(
            "hashtag", floor(unix_seconds("post_time") / gap_seconds).alias("slot")
        )
        .agg(
            F.min("post_time").alias("first_time"),
            F.max("post_time").alias("last_time"),
            F.count("*").alias("count"),
        )
        .drop("slot")
    )


def merge_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge a tag's spans that overlap or are at most `gap_seconds` apart into sessions with the same schema."""
    tag_window = Window.partitionBy("hashtag").orderBy("first_time", "last_time")
    max_prior_end = F.max("last_time").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_gap",
            unix_seconds("first_time") - unix_seconds(max_prior_end) > gap_seconds,
        )
        .withColumn("wave", count_if("follows_gap").over(tag_window))
        .groupBy("hashtag", "wave")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("count").alias("count"),
        )
        .drop("wave")
    )


def _explode_hashtags(posts: DataFrame) -> DataFrame:
    return posts.withColumn("hashtag", explode("hashtags")).where(
        col("hashtag").isNotNull()
    )
