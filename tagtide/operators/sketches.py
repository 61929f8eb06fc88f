"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    trunc,
    when,
)

from tagtide.operators.posts import located_posts
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.rows import coalesce_splits

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def frequent_hashtags(posts: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return all non-null tags with a share of at least 2 / `inverse_support`, and none below 1 / `inverse_support`.

    The first pass finds heavy-hitter candidates using `inverse_support` counters per task (Karp, Shenker and
    Papadimitriou, 2003). The second counts each candidate and groups all other tags together, so
    `approx_count` is actually exact.
    """
    tags = posts.select(explode("hashtags").alias("hashtag")).where(
        col("hashtag").isNotNull()
    )
    summary = (
        coalesce_splits(tags)
        .freqItems(["hashtag"], 1 / inverse_support)
        .toDF("candidates")
    )
    candidates = checkpoint(
        summary.select(
            explode("candidates").alias("hashtag"), lit(True).alias("is_kept")
        )
    )
    counts = checkpoint(
        lookup_join(tags, candidates, "hashtag", "left")
        .groupBy(when(col("is_kept"), col("hashtag")).alias("hashtag"))
        .agg(count("*").alias("approx_count")),
        total=F.sum("approx_count"),
    )
    return counts.frame.withColumn(
        "total", lit(counts.metrics["total"]).cast("long")
    ).where(
        col("hashtag").isNotNull()
        & (col("approx_count") * inverse_support >= col("total"))
    )


def daily_summaries(posts: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of post ids and tags per country and day."""
    exploded = located_posts(posts).select(
        "country_code",
        "post_day",
        "id",
        posexplode_outer("hashtags").alias("place", "hashtag"),
    )
    is_first_row_of_post = coalesce("place", lit(0)) == 0
    return exploded.groupBy("country_code", "post_day").agg(
        count_if(is_first_row_of_post).alias("row_count"),
        hll_sketch_agg("id", sketch_bits).alias("posts"),
        # HLL sketches ignore empty strings, so add a prefix to ensure the empty tag is counted.
        hll_sketch_agg(concat(lit("#"), "hashtag"), sketch_bits).alias("hashtags"),
    )


def estimate_distinct_posts_and_tags(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per country and week, plus country totals with a null `week_start`."""
    country = col("country_code")
    week = col("week_start")
    return (
        summaries.withColumn("week_start", trunc("post_day", "week"))
        .groupingSets([[country, week], [country]], country, week)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("posts")).alias("approx_posts"),
            hll_sketch_estimate(hll_union_agg("hashtags")).alias("approx_hashtags"),
        )
    )


def engagement_quantiles(
    posts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute approximate retweet percentiles per country. Each result is a value observed in that country."""
    quantiles = percentile_approx(
        "retweet_count", [percent / 100 for percent in percentiles], accuracy
    )
    percentile_pairs = arrays_zip(
        lit(list(percentiles)).alias("pct"), "approx_retweets"
    )
    return (
        coalesce_splits(posts.dropna(subset=["country_code", "retweet_count"]))
        .groupBy("country_code")
        .agg(count("*").alias("row_count"), quantiles.alias("approx_retweets"))
        .select("country_code", "row_count", inline(percentile_pairs))
        .select("country_code", "pct", "row_count", "approx_retweets")
    )
