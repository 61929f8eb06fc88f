"""Evaluation metrics computed from the output of `scoring.predict_pools`. Duplicate test posts are all counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tagtide.classifier.labels import with_topic_name
from tagtide.functions.numbers import safe_divide, total
from tagtide.plans.checkpoints import Measured


def accuracy_aggregates() -> list[Column]:
    """Return aggregates for `total`, `correct`, `unmatched` and `accuracy`. Unmatched posts count as incorrect."""
    total_count = total("row_count")
    correct_count = total("row_count", where=col("predicted_label") == col("label"))
    return [
        total_count.alias("total"),
        correct_count.alias("correct"),
        total("row_count", where=col("predicted_label").isNull()).alias("unmatched"),
        safe_divide(correct_count, total_count).alias("accuracy"),
    ]


def accuracy_by(
    outcomes: DataFrame, group_col: str, values: Sequence[int | str]
) -> DataFrame:
    """Compute `accuracy_aggregates` grouped by `group_col`, including any of `values` that have no test posts."""
    all_groups = outcomes.sparkSession.range(1).select(
        explode(lit(list(values))).alias(group_col)
    )
    return (
        outcomes.unionByName(all_groups, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(*accuracy_aggregates())
    )


def classifier_metrics(outcomes: DataFrame) -> DataFrame:
    """Return one row of metrics. Unmatched posts count as correct in `accuracy` and incorrect in `strict_accuracy`."""
    correct_or_unmatched = col("correct") + col("unmatched")
    return outcomes.agg(*accuracy_aggregates()).select(
        col("total").alias("total_predictions"),
        correct_or_unmatched.alias("correct_predictions"),
        "unmatched",
        safe_divide(correct_or_unmatched, "total").alias("accuracy"),
        col("accuracy").alias("strict_accuracy"),
    )


def confusion_matrix(outcomes: DataFrame, labels: Measured) -> DataFrame:
    """Count test posts by actual `topic` and `predicted_topic`, which is null for unmatched posts."""
    counts = outcomes.groupBy("label", "predicted_label").agg(
        F.sum("row_count").alias("row_count")
    )
    with_topics = with_topic_name(counts, labels, "label", "topic")
    with_topics = with_topic_name(
        with_topics, labels, "predicted_label", "predicted_topic"
    )
    return with_topics.select("topic", "predicted_topic", "row_count")


def precision_recall(outcomes: DataFrame, labels: Measured) -> DataFrame:
    """Compute precision, recall and F1 for every topic. A metric is 0 when its denominator is 0."""
    confusion_counts = confusion_matrix(outcomes, labels)
    unpivoted = confusion_counts.selectExpr(
        "row_count",
        "topic = predicted_topic AS is_hit",
        "stack(2, topic, true, predicted_topic, false) AS (subject, is_actual)",
    )
    all_topics = labels.frame.select(col("topic").alias("subject"))
    counts = (
        unpivoted.unionByName(all_topics, allowMissingColumns=True)
        .where(col("subject").isNotNull())
        .groupBy(col("subject").alias("topic"))
        .agg(
            total("row_count", where=col("is_actual")).alias("actual"),
            total("row_count", where=~col("is_actual")).alias("predicted"),
            total("row_count", where=col("is_actual") & col("is_hit")).alias("correct"),
        )
    )
    return counts.withColumns(
        {
            "precision": safe_divide("correct", "predicted"),
            "recall": safe_divide("correct", "actual"),
            "f1": safe_divide(2 * col("correct"), col("actual") + col("predicted")),
        }
    )
