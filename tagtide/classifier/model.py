"""Model training. A model stores each label's most frequent words and counts, without smoothing or normalization."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from tagtide.classifier.labels import topic_labels, with_label, with_topic_name
from tagtide.functions.splits import is_training
from tagtide.functions.text import words
from tagtide.plans.checkpoints import Measured, measure
from tagtide.plans.matrix import WeightMatrix
from tagtide.plans.ranking import top_k_per_group
from tagtide.sources.filesystem import overwrite_writer

TOP_WORDS = 200

_SAVED_MODEL_SCHEMA = (
    "label INT, topic STRING, word STRING, word_count BIGINT, rank INT, part STRING"
)


def explode_post_words(posts: DataFrame, *columns: str) -> DataFrame:
    """Explode each post's text and description into one row per word occurrence: (*columns, word)."""
    return posts.select(*columns, explode(words()).alias("word"))


def count_words(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each word per group: (*group_cols, word, word_count)."""
    return (
        explode_post_words(posts, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(count("*").alias("word_count"))
    )


def rank_words(
    counts: DataFrame, group_cols: Sequence[str], top_words: int
) -> DataFrame:
    """Return each group's most frequent words with their `rank`, breaking ties by code-point order."""
    return top_k_per_group(counts, group_cols, [desc("word_count"), "word"], top_words)


def build_weight_matrix(
    vocabulary: DataFrame, labels: Measured, variant_cols: Sequence[str] = ()
) -> WeightMatrix:
    """Pack a vocabulary into a weight matrix for scoring. `variant_cols` distinguish multiple vocabularies."""
    return WeightMatrix.pack(
        vocabulary, [*variant_cols, "word"], "label", "word_count", labels.rows
    )


@dataclass(frozen=True)
class WordModel:
    """Word-frequency model with labels (topic, label) and a vocabulary (label, word, word_count, rank)."""

    labels: Measured
    vocabulary: DataFrame

    @classmethod
    def train(
        cls, topic_posts: DataFrame, top_words: int = TOP_WORDS, hold_out: bool = True
    ) -> "WordModel":
        """Index the topics of all posts, then fit on the training split, or on all posts if `hold_out` is false."""
        labels = topic_labels(topic_posts)
        training_posts = with_label(
            topic_posts.where(is_training()) if hold_out else topic_posts, labels
        )
        return cls(
            labels,
            rank_words(count_words(training_posts, "label"), ["label"], top_words),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        """Load a model written by `save`."""
        model_df = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(path)
        labels = model_df.where(col("part") == "labels").select("topic", "label")
        return cls(
            measure(labels),
            model_df.where(col("part") == "vocabulary").drop("topic", "part"),
        )

    def save(self, path: str) -> None:
        """Overwrite the model at `path`. Labels and vocabulary are saved in a single write to keep them consistent."""
        labels = self.labels.frame.select("label", "topic", lit("labels").alias("part"))
        model_df = labels.unionByName(
            self.vocabulary.withColumn("part", lit("vocabulary")),
            allowMissingColumns=True,
        )
        overwrite_writer(model_df, path).partitionBy("part").save(format="parquet")

    def describe(self) -> DataFrame:
        """Return the vocabulary with topic names: (label, topic, word, word_count, rank)."""
        with_topics = with_topic_name(self.vocabulary, self.labels, "label", "topic")
        return with_topics.select("label", "topic", "word", "word_count", "rank")

    @cached_property
    def weights(self) -> WeightMatrix:
        """The vocabulary as a weight matrix for scoring."""
        return build_weight_matrix(self.vocabulary, self.labels)


def distinctive_words(
    topic_posts: DataFrame, k: int = 20, min_count: int = 5
) -> DataFrame:
    """Return each topic's top `k` words by the share of their occurrences in that topic, excluding hashtags."""
    counts = count_words(topic_posts.where(col("topic").isNotNull()), "topic")
    shares = (
        counts.where(~col("word").contains("#"))
        .withColumn("total_count", F.sum("word_count").over(Window.partitionBy("word")))
        .where(col("word_count") >= min_count)
        .withColumn("share", col("word_count") / col("total_count"))
    )
    ranked = top_k_per_group(
        shares, ["topic"], [desc("share"), desc("word_count"), "word"], k
    )
    return ranked.select("topic", "rank", "word", "word_count", "total_count", "share")
