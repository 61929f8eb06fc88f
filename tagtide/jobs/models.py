"""Model training and batch inference jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tagtide.classifier.model import TOP_WORDS, WordModel
from tagtide.classifier.scoring import classify_posts, filter_posts_without_topic
from tagtide.functions.splits import is_training
from tagtide.learning.origins import CountryModel
from tagtide.plans.checkpoints import write_table
from tagtide.schemas import TOPIC_POST
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import read_posts, write_parquet

log = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    top_words: int = TOP_WORDS,
    hold_out: bool = False,
) -> None:
    """Train on topic posts, excluding the test set if `hold_out` is set, and overwrite the saved model."""
    check_paths(spark, input_path, model_path)
    WordModel.train(
        read_posts(spark, input_path, TOPIC_POST), top_words, hold_out
    ).save(model_path)


def label_topicless_posts(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Write a predicted topic for each flat post that has none of the saved model's topics."""
    for source_path in (input_path, model_path):
        check_paths(spark, source_path, output_path)
    model = WordModel.load(spark, model_path)
    posts = filter_posts_without_topic(read_posts(spark, input_path), model)
    return write_parquet(
        classify_posts(posts, model, keep=("id", "country_code")), output_path
    )


def infer_countries(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Train a country classifier and write predictions for flat posts with a null country code.

    About 70% of the posts with a country are used for training. The rest form the test set, whose predictions are also returned.
    """
    check_paths(spark, input_path, model_path, output_path)
    posts = read_posts(spark, input_path)
    is_unlabeled = col("country_code").isNull()
    model = CountryModel.train(posts.where(is_training()), model_path)
    is_correct = (col("predicted_country") == col("country_code")).cast("int")
    predictions = write_table(
        model.predict(posts.where(is_unlabeled | ~is_training())),
        accuracy=avg(is_correct),
    )
    log.info("Accuracy on the test posts: %s", predictions.metrics["accuracy"])
    return predictions.frame.where(~is_unlabeled).union(
        write_parquet(predictions.frame.where(is_unlabeled), output_path)
    )
