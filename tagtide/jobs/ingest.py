"""Ingestion jobs for posts."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tagtide.operators.quality import ACCEPTED, LINE_STATUSES, validate_lines
from tagtide.plans.checkpoints import write_table
from tagtide.schemas import POST_COLUMNS, POST_LINE
from tagtide.sources.archive import read_archive, reload_day, write_archive
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import read_posts, stream_lines, write_parquet
from tagtide.sources.raw_archive import RawArchive
from tagtide.streaming.counts import daily_hashtag_counts

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Validation results: (line_id, file_name, status, id) for each line, and line counts by status."""

    lines: DataFrame
    counts: dict[str, int]


def ingest_with_quarantine(
    spark: SparkSession, input_path: str, output_path: str, invalid_path: str
) -> IngestReport:
    """Write a collector log's valid lines as flat posts and quarantine the rest unchanged, with their status.

    The log is a Parquet table of (line_id, file_name, line), and both outputs are Parquet. Each line is parsed once.
    """
    check_paths(spark, input_path, output_path, invalid_path)
    is_accepted = col("status") == ACCEPTED
    lines_with_status = validate_lines(
        spark.read.schema(POST_LINE).parquet(input_path).drop("received_at")
    )
    validated = write_table(
        lines_with_status.withColumn("line", when(~is_accepted, col("line"))),
        **{status: count_if(col("status") == status) for status in LINE_STATUSES},
    )
    write_parquet(validated.frame.where(is_accepted).select(POST_COLUMNS), output_path)
    write_parquet(
        validated.frame.where(~is_accepted).select(
            "line_id", "file_name", "status", "line"
        ),
        invalid_path,
    )
    log.info("Lines per status: %s", validated.metrics)
    return IngestReport(
        validated.frame.select("line_id", "file_name", "status", "id"),
        validated.metrics,
    )


def archive_posts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    day: date | str | None = None,
) -> DataFrame:
    """Load flat posts into a Parquet archive partitioned by day. If `day` is given, reload only that day."""
    check_paths(spark, input_path, output_path)
    posts = read_posts(spark, input_path)
    if day is None:
        write_archive(posts, output_path)
    else:
        reload_day(posts, output_path, day)
    return read_archive(spark, output_path)


def archive_raw_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Append a collector log's new files to a nested Parquet archive, preserving every field of every line."""
    check_paths(spark, input_path, output_path, replaced=False)
    archive = RawArchive(spark, output_path)
    new_file_count = archive.add_new_files(input_path)
    log.info(
        "Archived %d new files. The archive's schema is:\n%s",
        new_file_count,
        archive.schema.treeString(),
    )
    return archive.read()


def count_new_files(spark: SparkSession, input_path: str, folder: str) -> DataFrame:
    """Incrementally update the stored daily hashtag counts per country from unprocessed raw files."""
    check_paths(spark, input_path, folder, replaced=False)
    job = daily_hashtag_counts(stream_lines(spark, input_path), folder)
    job.catch_up()
    return job.result()
