"""Probabilistic topic classification with multinomial logistic regression. Does not require hashtags."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    concat,
    explode_outer,
    inline,
    lit,
    transform,
    unwrap_udt,
)

from tagtide.functions.text import extract_terms
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.rows import ensure_min_partitions
from tagtide.sources.filesystem import check_replaceable

# The weight matrix (topics x hashed features) is broadcast, so its size is capped. More topics mean more hash collisions.
MAX_WEIGHTS, MAX_TOPICS = 2**22, 2**12


@dataclass(frozen=True)
class TopicProbabilityModel:
    """A fitted pipeline of topic indexing, feature hashing and logistic regression."""

    stages: PipelineModel

    @classmethod
    def train(
        cls,
        topic_posts: DataFrame,
        path: str,
        l2_penalty: float = 1.0,
        iterations: int = 20,
    ) -> "TopicProbabilityModel":
        """Train on all posts with a topic, overwrite the model at `path`, and return the reloaded model.

        Feature hashing retains every term without collecting a vocabulary.
        `l2_penalty` is the precision of a Gaussian prior on the weights, so its effect decreases with more training data.
        """
        check_replaceable(topic_posts.sparkSession, path, "{metadata,stages}")
        labeled_posts = ensure_min_partitions(
            topic_posts.where(col("topic").isNotNull())
        )
        examples = checkpoint(_with_terms(labeled_posts).select("topic", "terms"))
        occurrences = examples.frame.select(
            "topic", explode_outer("terms").alias("term")
        )
        num_topics, vocab_size = occurrences.agg(
            approx_count_distinct("topic"), approx_count_distinct("term")
        ).first()
        if not 0 < num_topics <= MAX_TOPICS:
            raise ValueError(
                f"The posts must have from 1 to {MAX_TOPICS} topics to learn from, not {num_topics}"
            )
        num_features = min(1 << vocab_size.bit_length(), MAX_WEIGHTS // num_topics)
        stages = [
            StringIndexer(inputCol="topic", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=max(num_features, MAX_WEIGHTS // MAX_TOPICS),
            ),
            LogisticRegression(
                family="multinomial",
                regParam=l2_penalty / examples.rows,
                standardization=False,
                maxIter=iterations,
            ),
        ]
        # A newly fitted two-class model references the SparkSession and cannot be serialized to tasks. A reloaded one can.
        Pipeline(stages=stages).fit(examples.frame).write().overwrite().save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "TopicProbabilityModel":
        """Load a model saved by `train`."""
        return cls(PipelineModel.load(path))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add `predicted_topic` and its `probability` to each post, without a shuffle."""
        indexer, hashing_tf, lr_model = self.stages.stages
        prediction = _predict_topic(posts.sparkSession, lr_model, indexer.labels)
        return hashing_tf.transform(_with_terms(posts)).select(
            *posts.columns, inline(array(prediction))
        )


def _predict_topic(
    spark: SparkSession, lr_model: LogisticRegressionModel, topics: list[str]
) -> Column:
    """Return a (predicted_topic, probability) struct, using only the weights of each row's nonzero `features`.

    This bypasses the model's `transform`, which scans all weights for every row when they are stored as a sparse matrix.
    """
    # A single-class model has an infinite intercept.
    model_params = lr_model.coefficientMatrix.toArray().copy(order="C"), np.nan_to_num(
        lr_model.interceptVector.toArray()
    )
    broadcast_params = spark.sparkContext.broadcast(model_params)

    @arrow_udf("predicted_topic STRING, probability DOUBLE")
    def predict_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(indices).to_numpy()
        feature_indices = indices.flatten().to_numpy()
        counts = values.flatten().to_numpy()
        labels, (max_margin, log_sum_exp) = np.zeros(len(indices), np.int64), np.full(
            (2, len(indices)), -np.inf
        )
        for label, (weights, intercept) in enumerate(
            zip(*broadcast_params.value, strict=True)
        ):
            margin = intercept + np.bincount(
                row_indices, weights[feature_indices] * counts, len(indices)
            )
            labels[margin > max_margin] = label
            max_margin = np.maximum(max_margin, margin)
            log_sum_exp = np.logaddexp(log_sum_exp, margin)
        output_arrays = [
            pa.array(topics).take(labels),
            np.exp(max_margin - log_sum_exp),
        ]
        return pa.StructArray.from_arrays(
            output_arrays, ["predicted_topic", "probability"]
        )

    features = unwrap_udt("features")
    return predict_batch(features["indices"], features["values"])


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add a `terms` column of text and user description terms, prefixing the latter with '~' to distinguish them."""
    description_terms = transform(
        extract_terms("user_description"), lambda term: concat(lit("~"), term)
    )
    return posts.withColumn("terms", concat(extract_terms("text"), description_terms))
