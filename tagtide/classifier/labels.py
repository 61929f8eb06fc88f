"""Topic label encoding and the train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tagtide.functions.splits import is_training
from tagtide.plans.checkpoints import Measured
from tagtide.plans.joins import lookup_join
from tagtide.plans.ranking import number_rows


def topic_labels(topic_posts: DataFrame) -> Measured:
    """Index topics from 0 by descending row count and return (topic, row_count, label).

    Ties are broken by code-point order. The null topic also gets a label, but it is never assigned to a post.
    """
    counts = topic_posts.groupBy("topic").agg(count("*").alias("row_count"))
    return number_rows(counts, [desc("row_count"), "topic"], "label")


def with_label(topic_posts: DataFrame, labels: Measured) -> DataFrame:
    """Add `label`, dropping the posts without a topic."""
    return lookup_join(topic_posts, labels.select("topic", "label"), "topic").select(
        *topic_posts.columns, "label"
    )


def with_topic_name(
    df: DataFrame, labels: Measured, label_col: str, output_col: str
) -> DataFrame:
    """Look up the topic name for `label_col` and add it as `output_col`; null if the label is null."""
    return lookup_join(
        df,
        labels.select(col("label").alias(label_col), col("topic").alias(output_col)),
        label_col,
        "left",
    )


def labeled_split(topic_posts: DataFrame, labels: Measured) -> DataFrame:
    """Build the classifier input: (id, text, topic, user_description, label, is_training).

    Null descriptions are replaced with empty strings.
    """
    description = coalesce("user_description", lit("")).alias("user_description")
    posts = topic_posts.select("id", "text", "topic", description)
    return with_label(posts, labels).withColumn("is_training", is_training())
