"""Parquet archive of flat posts, partitioned by UTC day. Posts without a valid timestamp go to the null partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from tagtide.functions.times import day_of, parse_date, parse_post_time
from tagtide.plans.rows import with_column_computed_once
from tagtide.schemas import POST, POST_COLUMNS
from tagtide.sources.filesystem import Files, check_replaceable, overwrite_writer

_MARKER = "_POSTS_BY_DAY"

ARCHIVED_POST = StructType(
    [
        *POST,
        StructField("post_time", TimestampType()),
        StructField("post_day", DateType()),
    ]
)


def write_archive(posts: DataFrame, path: str) -> None:
    """Overwrite the entire archive."""
    # Rebalancing keeps the file count per day low while splitting skewed days across tasks.
    overwrite_writer(
        _with_time_columns(posts).hint("rebalance", "post_day"), path
    ).partitionBy("post_day").save(format="parquet")
    _write_marker(posts.sparkSession, path)


def is_archive(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the archive marker file."""
    return Files(spark).exists(f"{path}/{_MARKER}")


def reload_day(posts: DataFrame, path: str, day: date | str) -> None:
    """Overwrite one day's partition with the matching rows of `posts`, leaving other partitions untouched.

    If `posts` has no rows for that day, the partition is emptied.
    """
    day = parse_date(day)
    check_replaceable(posts.sparkSession, path)
    day_df = _with_time_columns(posts).where(col("post_day") == day).drop("post_day")
    overwrite_writer(day_df.hint("rebalance"), f"{path}/post_day={day}").save(
        format="parquet"
    )
    _write_marker(posts.sparkSession, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived posts with `post_time` and `post_day`. Date-range reports benefit from partition pruning."""
    return spark.read.schema(ARCHIVED_POST).parquet(path)


def _with_time_columns(posts: DataFrame) -> DataFrame:
    timestamped_df = with_column_computed_once(
        posts.select(*POST_COLUMNS), "post_time", parse_post_time()
    )
    return timestamped_df.withColumn("post_day", day_of("post_time"))


def _write_marker(spark: SparkSession, path: str) -> None:
    if not is_archive(spark, path):
        Files(spark).publish_text(f"{path}/{_MARKER}", "")
