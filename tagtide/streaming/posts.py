"""Streaming jobs for flattening, topic assignment, classification and deduplication of posts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tagtide.classifier.model import WordModel
from tagtide.classifier.scoring import classify_posts
from tagtide.functions.text import TEXT_COLUMNS
from tagtide.operators.posts import flatten, flatten_lines, parse_lines
from tagtide.operators.topics import with_topic
from tagtide.sources.filesystem import Files, overwrite_writer
from tagtide.streaming.job import StreamJob


def flatten_posts(lines: DataFrame, folder: str) -> StreamJob:
    """Append a flattened post for every non-blank raw line."""
    return StreamJob.appending(flatten_lines(lines), folder)


def assign_topics(
    nested_posts: DataFrame, folder: str, topics: Sequence[str]
) -> StreamJob:
    """Flatten nested posts and append those matching one of `topics`, with the topic assigned."""
    return StreamJob.appending(with_topic(flatten(nested_posts), topics), folder)


def classify(nested_posts: DataFrame, folder: str, model: WordModel) -> StreamJob:
    """Append (id, predicted_topic, confidence) for every nested post."""
    posts = flatten(nested_posts).select("id", *TEXT_COLUMNS)
    schema = "id BIGINT, predicted_topic STRING, confidence BIGINT"
    return _batch_append_job(
        posts,
        folder,
        lambda batch_df: classify_posts(batch_df, model),
        schema,
        "append",
    )


def first_deliveries(lines: DataFrame, folder: str) -> StreamJob:
    """Deduplicate (line_id, received_at, line) by post ID, appending each first (id, line_id, received_at, text).

    `dropDuplicates` would keep an arbitrary delivery within a batch and shuffle all copies of a post to one task.
    Instead, the state only counts deliveries per ID, and an ID is new if all of them are in the current batch.
    """
    posts = parse_lines(lines.select("line_id", "received_at", "line")).where(
        col("id").isNotNull()
    )
    deliveries = posts.select(
        "id", struct("received_at", "line_id", "text").alias("delivery")
    )
    delivery_counts = posts.groupBy("id").agg(count("*").alias("deliveries_ever"))

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("id")
            .agg(
                F.min("delivery").alias("first"),
                (count("delivery") == F.max("deliveries_ever")).alias("is_new"),
            )
            .where("is_new")
            .select("id", "first.line_id", "first.received_at", "first.text")
        )

    deliveries_and_counts = deliveries.unionByName(
        delivery_counts, allowMissingColumns=True
    )
    schema = "id BIGINT, line_id BIGINT, received_at TIMESTAMP, text STRING"
    return _batch_append_job(
        deliveries_and_counts, folder, deduplicate, schema, "update"
    )


def _batch_append_job(
    stream: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    output_mode: str,
) -> StreamJob:
    """Create a job that writes each transformed batch to its own partition, which is overwritten on retry."""
    spark = stream.sparkSession
    path = f"{folder}/rows"
    Files(spark).make_folder(path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_writer(transform(batch_df), f"{path}/batch={batch_id}").save(
            format="parquet"
        )

    return StreamJob(
        stream,
        folder,
        lambda: spark.read.schema(schema).parquet(path).drop("batch"),
        write_batch,
        output_mode,
    )
