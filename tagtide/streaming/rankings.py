"""Streaming jobs that maintain top-k rankings incrementally.

Spark keeps exact counts in state and emits those updated by each batch. Counts never decrease, so the new
top k is a subset of the previous top k and the updated items, and a batch never has to rank the whole state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.classifier.model import TOP_WORDS, count_words, rank_words
from tagtide.operators.hashtags import TOP_HASHTAGS, count_hashtags, rank_hashtags
from tagtide.operators.weekly import WEEK_AND_COUNTRY, WEEKLY_TOPICS, counts_by_week
from tagtide.plans.rows import coalesce_to_cores
from tagtide.sources.versioned import VersionedTable, empty_frame
from tagtide.streaming.job import StreamJob


def top_hashtags(posts: DataFrame, folder: str, k: int = TOP_HASHTAGS) -> StreamJob:
    """Publish (rank, hashtag, count) after every batch of flat posts."""
    return _ranking_job(
        count_hashtags(posts), folder, lambda counts: rank_hashtags(counts, [], k)
    )


def weekly_top_topics(
    posts: DataFrame, folder: str, k: int = WEEKLY_TOPICS
) -> StreamJob:
    """Publish (week_start, country_code, rank, hashtag, count) after every batch of flat posts."""
    return _ranking_job(
        counts_by_week(posts),
        folder,
        lambda counts: rank_hashtags(counts, WEEK_AND_COUNTRY, k),
    )


def topic_vocabulary(
    topic_posts: DataFrame, folder: str, top_words: int = TOP_WORDS
) -> StreamJob:
    """Publish the classifier's vocabulary, (topic, word, word_count, rank), after every batch of topic posts."""
    totals = count_words(topic_posts.where(col("topic").isNotNull()), "topic")
    return _ranking_job(
        totals, folder, lambda counts: rank_words(counts, ["topic"], top_words)
    )


def _ranking_job(
    totals: DataFrame, folder: str, rank: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    """Create an idempotent job that ranks `totals`, a streaming aggregate whose last column is the count."""
    spark = totals.sparkSession
    *keys, count_column = totals.columns
    table = VersionedTable.open_or_create(
        spark, f"{folder}/ranking", rank(empty_frame(spark, totals.schema)).schema
    )

    def publish(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = updated_counts.union(table.read().select(totals.columns))
        ranking = rank(
            candidates.groupBy(keys).agg(F.max(count_column).alias(count_column))
        )
        table.replace(coalesce_to_cores(ranking), batch=batch_id)

    return StreamJob(totals, folder, table.read, publish, "update")
