"""Weekly drift in each topic's word distribution, used to decide when to retrain the classifier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log2

from tagtide.classifier.model import count_words
from tagtide.functions.numbers import total
from tagtide.functions.times import week_of
from tagtide.operators.posts import timed_posts
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join

_TOPIC_WEEK_KEYS = ["topic", "week_start"]


def topic_word_drift(topic_posts: DataFrame) -> DataFrame:
    """Compare a topic's word distribution in each week with that of all prior weeks, where both are non-empty.

    `word_count` and `earlier_count` are the word occurrences in the current and prior weeks, and `unseen_count` is the
    occurrences of words new to the topic. `divergence` is the Jensen-Shannon divergence in bits over all words. A word
    missing from one distribution contributes half its probability in the other, so only the current week's words need
    a row.
    """
    posts = timed_posts(topic_posts.where(col("topic").isNotNull())).withColumn(
        "week_start", week_of("post_time")
    )
    counts = checkpoint(
        count_words(posts, *_TOPIC_WEEK_KEYS).withColumnRenamed("word_count", "now")
    ).frame
    weekly_totals = counts.groupBy(_TOPIC_WEEK_KEYS).agg(
        F.sum("now").alias("word_count")
    )
    weekly_totals = weekly_totals.withColumn(
        "earlier_count", _sum_over_prior_weeks("word_count", "topic")
    ).where(col("earlier_count") > 0)

    current_freq = col("now") / col("word_count")
    prior_freq = col("earlier") / col("earlier_count")
    overlap = (
        current_freq * log2(1 + prior_freq / current_freq)
        + prior_freq * log2(1 + current_freq / prior_freq)
    ) / 2
    return (
        lookup_join(
            counts.withColumn("earlier", _sum_over_prior_weeks("now", "topic", "word")),
            checkpoint(weekly_totals),
            _TOPIC_WEEK_KEYS,
        )
        .groupBy(*_TOPIC_WEEK_KEYS, "word_count", "earlier_count")
        .agg(
            total("now", where=col("earlier").isNull()).alias("unseen_count"),
            greatest(1 - total(overlap), lit(0.0)).alias("divergence"),
        )
    )


def _sum_over_prior_weeks(column: str, *partition_cols: str) -> Column:
    """Sum `column` over the preceding weeks in each partition; null for the first week."""
    week_window = Window.partitionBy(*partition_cols).orderBy("week_start")
    return F.sum(column).over(week_window.rowsBetween(Window.unboundedPreceding, -1))
