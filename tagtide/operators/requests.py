"""Batch processing of date-range requests (request_id, start_date, end_date) in a single scan of the posts.

Posts are pre-aggregated by day, and the daily counts are summed for each distinct range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tagtide.functions.times import parse_report_date
from tagtide.operators.countries import REPORT_THRESHOLD, daily_country_counts
from tagtide.operators.hashtags import (
    TOP_HASHTAGS,
    prune_top_k_candidates,
    count_hashtags,
    rank_hashtags,
)
from tagtide.operators.posts import timed_posts
from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join

DATE_RANGE_COLUMNS = ("first_day", "last_day")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed dates as `first_day` and `last_day`, and a rejection `reason` that is null for valid requests."""
    reason = (
        when(col("start_date").isNull() | col("end_date").isNull(), "missing_date")
        .when(col("first_day").isNull(), "bad_start_date")
        .when(col("last_day").isNull(), "bad_end_date")
        .when(col("first_day") > col("last_day"), "start_after_end")
    )
    parsed = requests.withColumns(
        {
            "first_day": parse_report_date("start_date"),
            "last_day": parse_report_date("end_date"),
        }
    )
    return parsed.withColumn("reason", reason)


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its `reason`."""
    return (
        validate_requests(requests)
        .where(col("reason").isNotNull())
        .drop(*DATE_RANGE_COLUMNS)
    )


def country_counts_for_requests(
    posts: DataFrame, requests: DataFrame, more_than: int = REPORT_THRESHOLD
) -> DataFrame:
    """Count posts per request and country, keeping countries above the threshold."""
    valid = _valid_requests(requests)
    counts = _sum_by_range(daily_country_counts(posts), "country_code", valid).where(
        col("count") > more_than
    )
    return lookup_join(counts, valid, DATE_RANGE_COLUMNS).select(
        "request_id", "country_code", "count"
    )


def top_hashtags_for_requests(
    posts: DataFrame, requests: DataFrame, k: int = TOP_HASHTAGS
) -> DataFrame:
    """Return the `k` most frequent tags worldwide for each request."""
    valid = _valid_requests(requests)
    counts = _sum_by_range(
        prune_top_k_candidates(count_hashtags(timed_posts(posts), "post_day"), [], k),
        "hashtag",
        valid,
    )
    return lookup_join(
        rank_hashtags(counts, DATE_RANGE_COLUMNS, k), valid, DATE_RANGE_COLUMNS
    ).select("request_id", "rank", "hashtag", "count")


def _valid_requests(requests: DataFrame) -> Measured:
    return checkpoint(
        validate_requests(requests)
        .where(col("reason").isNull())
        .select("request_id", *DATE_RANGE_COLUMNS)
    )


def _sum_by_range(
    daily_counts: DataFrame, key: str, valid_requests: Measured
) -> DataFrame:
    """Sum daily counts per distinct date range and `key`.

    Each range is clamped to the dates the data spans, then exploded into days to allow an equi-join on `post_day`.
    """
    epoch_day = unix_date("post_day")
    daily = checkpoint(daily_counts, earliest=F.min(epoch_day), latest=F.max(epoch_day))
    min_date, max_date = (
        date_from_unix_date(lit(daily.metrics[bound] or 0))
        for bound in ("earliest", "latest")
    )
    start = greatest("first_day", min_date)
    end = least("last_day", max_date)
    ranges = (
        valid_requests.frame.select(*DATE_RANGE_COLUMNS).distinct().where(start <= end)
    )
    range_days = checkpoint(
        ranges.withColumn("post_day", explode(sequence(start, end)))
    )
    return (
        lookup_join(daily.frame, range_days, "post_day")
        .groupBy(*DATE_RANGE_COLUMNS, key)
        .agg(F.sum("count").alias("count"))
    )
