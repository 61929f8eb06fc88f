"""The six standard jobs. Each validates its arguments first and overwrites any previous output.

raw lines -> flatten_posts -+-> top_hashtags
                            +-> assign_topics -> topic_predictions
                            +-> country_counts
                            +-> weekly_top_topics
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from tagtide import schemas
from tagtide.classifier.model import TOP_WORDS, WordModel
from tagtide.classifier.scoring import predict_held_out
from tagtide.functions.times import parse_date
from tagtide.operators import countries, hashtags, topics, weekly
from tagtide.operators.posts import flatten_lines
from tagtide.plans.checkpoints import checkpoint, write_table
from tagtide.sources.csv_files import read_csv, write_csv, write_sorted_report
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import (
    format_of,
    is_parquet,
    read_lines,
    read_posts,
    write_json,
)

SAMPLE_SIZE = 10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedPosts:
    """Posts read back from the output folder, and the number of rows written."""

    posts: DataFrame
    count: int


@dataclass(frozen=True)
class HashtagRanking:
    """(rank, hashtag, count), and the ranked tags as one line of text."""

    table: DataFrame
    as_list: str


@dataclass(frozen=True)
class SavedPredictions:
    """Predictions read back from the output folder, with sample rows and accuracy metrics."""

    predictions: DataFrame
    sample: list[Row]
    total: int
    correct: int

    @property
    def accuracy(self) -> float:
        """The fraction of predictions that are correct, or 0 if there are no predictions."""
        return self.correct / self.total if self.total else 0.0


def flatten_posts(spark: SparkSession, input_path: str, output_path: str) -> SavedPosts:
    """Flatten raw JSON Lines files to the nine-column post schema and write the result as JSON Lines."""
    check_paths(spark, input_path, output_path)
    count = write_json(flatten_lines(read_lines(spark, input_path)), output_path)
    log.info("Wrote %d flat posts to %s", count, output_path)
    return SavedPosts(spark.read.json(output_path, schemas.POST), count)


def top_hashtags(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    k: int = hashtags.TOP_HASHTAGS,
) -> HashtagRanking:
    """Rank the top `k` hashtags of flat posts at a .json or .parquet path, and optionally write the ranking."""
    format_of(input_path)
    check_paths(spark, input_path, *filter(None, [output_path]))
    ranking = checkpoint(hashtags.top_hashtags(read_posts(spark, input_path), k)).frame
    if output_path:
        write_sorted_report(ranking, output_path, ["rank"])
    ranked_rows = sorted(ranking.collect())
    for row in ranked_rows:
        log.info("%3d. %s: %d", *row)
    hashtags_text = ", ".join(
        "null" if row.hashtag is None else row.hashtag for row in ranked_rows
    )
    log.info("Most used hashtags: %s", hashtags_text)
    return HashtagRanking(ranking, hashtags_text)


def assign_topics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = hashtags.TOP_HASHTAGS,
    ranking: DataFrame | None = None,
) -> SavedPosts:
    """Assign topics to flat posts and write the posts that have one.

    Pass a precomputed `ranking` of their hashtags to avoid an extra scan.
    """
    check_paths(spark, input_path, output_path)
    posts = read_posts(spark, input_path).select(schemas.POST_COLUMNS)
    count = write_json(
        topics.with_topic(posts, topics.topic_list(posts, k, ranking)), output_path
    )
    log.info("Wrote %d topic posts to %s", count, output_path)
    return SavedPosts(spark.read.json(output_path, schemas.TOPIC_POST), count)


def topic_predictions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    top_words: int = TOP_WORDS,
    single_file: bool = False,
    strict: bool = False,
) -> SavedPredictions:
    """Train the classifier on about 70% of the topic posts and write predictions for the held-out set as CSV.

    A post that matches no model word falls back to its true label, or gets no prediction if `strict` is set.
    """
    check_paths(spark, input_path, output_path)
    posts = read_posts(spark, input_path, schemas.TOPIC_POST).select(
        "id", "text", "topic", "user_description"
    )
    # Labelling, training and scoring each scan the posts, so parse JSON once into a columnar staging table.
    staging_table = None if is_parquet(input_path) else write_table(posts)
    posts = staging_table.frame if staging_table else posts
    predictions = predict_held_out(
        posts, WordModel.train(posts, top_words), own_label_if_unmatched=not strict
    )
    if single_file:
        predictions = predictions.repartition(1)

    observation = Observation()
    correct_count = count_if(col("prediction") == col("label")).alias("correct")
    write_csv(
        predictions.observe(observation, F.count("*").alias("total"), correct_count),
        output_path,
    )
    if staging_table:
        staging_table.discard()

    output_df = read_csv(spark, output_path, schemas.PREDICTION)
    result = SavedPredictions(output_df, output_df.take(SAMPLE_SIZE), **observation.get)
    for row in result.sample:
        log.info(
            "Post %s: label %s (%s), predicted %s: %r",
            row.id,
            row.label,
            row.topic,
            row.prediction,
            row.text,
        )
    log.info(
        "%d of %d predictions are correct: accuracy %.4f",
        result.correct,
        result.total,
        result.accuracy,
    )
    return result


def country_counts(
    spark: SparkSession,
    input_path: str,
    start: date | str,
    end: date | str,
    output_path: str,
    more_than: int = countries.REPORT_THRESHOLD,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write post counts per country for a date range to a single CSV file, sorted by descending count."""
    start, end = parse_date(start), parse_date(end)
    check_paths(spark, input_path, output_path)
    report = countries.country_counts(
        read_posts(spark, input_path), start, end, more_than, time_zone
    )
    write_sorted_report(report, output_path, [desc("count"), "country_code"])
    return read_csv(spark, output_path, schemas.COUNTRY_REPORT)


def weekly_top_topics(
    spark: SparkSession,
    input_path: str,
    start: date | str,
    output_path: str,
    k: int = weekly.WEEKLY_TOPICS,
    full_last_day: bool = False,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write each country's top hashtags for the week beginning on `start` to a single CSV file."""
    start = parse_date(start)
    check_paths(spark, input_path, output_path)
    report = weekly.weekly_top_topics(
        read_posts(spark, input_path), start, k, full_last_day, time_zone
    )
    country_col, topic_col, count_col = schemas.WEEKLY_REPORT_HEADER
    write_sorted_report(
        report.toDF(country_col, topic_col, count_col),
        output_path,
        [country_col, desc(count_col), topic_col],
    )
    return read_csv(spark, output_path, schemas.WEEKLY_REPORT)
