"""Reporting jobs in addition to the two standard reports."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import countries, requests, views, weekly
from tagtide.plans.checkpoints import checkpoint
from tagtide.schemas import REPORT_REQUEST
from tagtide.sources.csv_files import write_csv, write_partitioned_report
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import read_posts, write_parquet


def all_weekly_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = weekly.WEEKLY_TOPICS,
) -> DataFrame:
    """Write each country's top hashtags to one CSV file per calendar week."""
    check_paths(spark, input_path, output_path)
    reports = checkpoint(
        weekly.top_hashtags_by_week(read_posts(spark, input_path), k)
    ).frame
    write_partitioned_report(
        reports, output_path, "week_start", ["country_code", "rank"]
    )
    return reports


def country_posting_hours(
    spark: SparkSession,
    input_path: str,
    start: date | str,
    end: date | str,
    time_zone: str,
    output_path: str,
) -> DataFrame:
    """Write each country's posting activity by weekday and hour in `time_zone` as Parquet."""
    check_paths(spark, input_path, output_path)
    return write_parquet(
        countries.posting_hours(read_posts(spark, input_path), start, end, time_zone),
        output_path,
    )


def answer_country_requests(
    spark: SparkSession,
    input_path: str,
    requests_path: str,
    output_path: str,
    invalid_path: str,
) -> DataFrame:
    """Count posts per country for a Parquet table of date-range requests, and quarantine invalid requests as CSV."""
    for source_path in (input_path, requests_path):
        check_paths(spark, source_path, output_path, invalid_path)
    requests_df = spark.read.schema(REPORT_REQUEST).parquet(requests_path)
    write_csv(requests.invalid_requests(requests_df), invalid_path)
    return write_parquet(
        requests.country_counts_for_requests(
            read_posts(spark, input_path), requests_df
        ),
        output_path,
    )


def answer_question(
    spark: SparkSession,
    input_path: str,
    question: str,
    parameters: Mapping[str, Any] | Iterable[tuple[str, Any]] = (),
) -> DataFrame:
    """Run a SQL query over flat posts and their topics."""
    views.register_views(read_posts(spark, input_path))
    return views.run_sql(spark, question, dict(parameters))
