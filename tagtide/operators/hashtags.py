"""Counting and ranking hashtags.

Every occurrence is counted, including duplicates within a post and duplicate rows. The empty string is a
valid tag, and null elements are grouped as a separate tag unless a function documents that it ignores them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
)

from tagtide.operators.posts import with_post_time
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.ranking import top_k_per_group

TOP_HASHTAGS = 20


def count_hashtags(posts: DataFrame, *keys: Column | str) -> DataFrame:
    """Count occurrences of each tag grouped by `keys`, returning (*keys, hashtag, count)."""
    exploded = (
        posts.select(*keys, "hashtags")
        .select("*", explode("hashtags").alias("hashtag"))
        .drop("hashtags")
    )
    return exploded.groupBy(exploded.columns).count()


def count_named_hashtags(posts: DataFrame, *keys: Column | str) -> DataFrame:
    """Like `count_hashtags`, ignoring null tags."""
    return count_hashtags(posts, *keys).where(col("hashtag").isNotNull())


def rank_hashtags(counts: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """The `k` most used tags of each group: (*group, rank, hashtag, count). Ties go by code point, null first."""
    ranked = top_k_per_group(counts, group_cols, [desc("count"), "hashtag"], k)
    return ranked.select(*group_cols, "rank", "hashtag", "count")


def prune_top_k_candidates(
    daily_counts: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Filter counts per `post_day`, group and tag to those that could affect the top `k` of any date range.

    The k-th highest count in a range is at least the k-th highest count on any of its days. A tag whose all-time
    total is below a day's threshold cannot reach the top `k` of a range containing that day. This prunes the long tail.
    """
    overall_count = F.sum("count").over(Window.partitionBy(*group_cols, "hashtag"))
    daily = checkpoint(daily_counts.withColumn("overall", overall_count)).frame
    keys = ["post_day", *group_cols]
    thresholds = (
        rank_hashtags(daily, keys, k)
        .where(col("rank") == k)
        .select(*keys, col("count").alias("bar"))
    )
    with_thresholds = lookup_join(daily, checkpoint(thresholds), keys, "left")
    return with_thresholds.where(col("overall") >= coalesce("bar", lit(0))).select(
        daily_counts.columns
    )


def top_hashtags(posts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """The `k` most used tags: (rank, hashtag, count)."""
    return rank_hashtags(count_hashtags(posts), [], k)


def format_hashtag_list(ranking: DataFrame) -> DataFrame:
    """Return one row with the tags joined by ", " in rank order. A null tag is rendered as "null"."""
    entries = sort_array(collect_list(struct("rank", "hashtag")))
    return ranking.agg(array_join(entries["hashtag"], ", ", "null").alias("hashtags"))


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """Return one row per tag occurrence, with its array index and the post's id, country and timestamp."""
    exploded = with_post_time(posts).select(
        "*", posexplode("hashtags").alias("tag_index", "hashtag")
    )
    return exploded.select("hashtag", "id", "tag_index", "country_code", "post_time")


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Count occurrences, rows and distinct post ids for each tag."""
    # Append the distinct tags to the array so a single pass counts both occurrences and rows.
    tags = concat("hashtags", array_distinct("hashtags"))
    exploded = posts.select(
        "id",
        size("hashtags").alias("length"),
        posexplode(tags).alias("place", "hashtag"),
    )
    is_occurrence = col("place") < col("length")
    return exploded.groupBy("hashtag").agg(
        count_if(is_occurrence).alias("count"),
        count_if(~is_occurrence).alias("row_count"),
        count_distinct("id").alias("post_count"),
    )


def hashtag_spellings(posts: DataFrame) -> DataFrame:
    """Count non-null tags case-insensitively and report the most frequent spelling of each."""
    totals = (
        count_named_hashtags(posts)
        .groupBy(lower("hashtag").alias("lower_tag"))
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("spellings"),
            F.min(struct((-col("count")).alias("rarity"), "hashtag")).alias("main"),
        )
    )
    return totals.select(
        "lower_tag",
        col("total").alias("count"),
        "spellings",
        col("main.hashtag").alias("main_spelling"),
        (-col("main.rarity")).alias("main_count"),
    )
