"""Multinomial naive Bayes over the full training vocabulary, stored as a distributed table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode, when

from tagtide.classifier.labels import with_label, with_topic_name
from tagtide.functions.numbers import total
from tagtide.functions.splits import is_training
from tagtide.functions.text import TEXT_COLUMNS, words
from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.matrix import WeightMatrix
from tagtide.plans.ranking import number_rows
from tagtide.plans.rows import with_row_key

TIE_TOLERANCE = 1e-9

# Sentinel token appended to every post; tokenization never produces it. Its weight is the topic's log prior.
_PRIOR_WORD = ""


def naive_bayes_topics(topic_posts: DataFrame) -> DataFrame:
    """Fit on the training set and return (id, topic, predicted_topic, log_score) for each test post.

    Uses Laplace (add-one) smoothing and ignores out-of-vocabulary words and words containing '#'.
    Ties are broken by choosing the first topic in code-point order.
    """
    posts = topic_posts.where(col("topic").isNotNull()).select(
        "id", "topic", *TEXT_COLUMNS
    )
    labels, weights = _train(posts.where(is_training()))
    test_words = _explode_non_hashtag_words(
        with_row_key(posts.where(~is_training())), "row_key", "id", "topic"
    )
    top_scores = weights.heaviest_by(
        test_words, ["row_key", "id", "topic"], TIE_TOLERANCE
    )
    predictions = with_topic_name(top_scores, labels, "best_column", "predicted_topic")
    return predictions.select(
        "id", "topic", "predicted_topic", col("best_sum").alias("log_score")
    )


def _explode_non_hashtag_words(posts: DataFrame, *columns: str) -> DataFrame:
    occurrences = posts.select(
        *columns, explode(array_append(words(), _PRIOR_WORD)).alias("word")
    )
    return occurrences.where(~col("word").contains("#"))


def _train(posts: DataFrame) -> tuple[Measured, WeightMatrix]:
    """Return topic labels in code-point order and the log probability of each word given each topic."""
    is_prior = col("word") == _PRIOR_WORD
    counts = checkpoint(
        _explode_non_hashtag_words(posts, "topic").groupBy("topic", "word").count(),
        posts=total("count", is_prior),
    )
    words_per_topic = counts.frame.groupBy("topic").agg(
        total("count", ~is_prior).alias("words")
    )
    labels = number_rows(words_per_topic, ["topic"], "label")

    labeled_counts = with_label(counts.frame, labels)
    matrix = WeightMatrix.pack(
        labeled_counts, ["word"], "label", "count", labels.rows, every_block=True
    )
    vocab_size = matrix.table.rows // matrix.blocks - 1
    divisors = WeightMatrix.pack(
        labels.frame, [], "label", f"words + {vocab_size}", labels.rows
    ).table
    log_prior = matrix.each_slot(f"ln(weights[{{slot}}] / {counts.metrics['posts']})")
    log_likelihood = matrix.each_slot(
        "ln((coalesce(weights[{slot}], 0) + 1) / divisors[{slot}])"
    )
    log_probs = lookup_join(
        matrix.table.frame,
        divisors.select("block", col("weights").alias("divisors")),
        "block",
    ).select(
        "word",
        "block",
        when(is_prior, log_prior).otherwise(log_likelihood).alias("weights"),
    )
    return labels, replace(matrix, table=matrix.table.bounding(log_probs))
