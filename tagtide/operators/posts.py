"""Parsing and flattening nested posts, and filtering them by time and location."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.functions.json_lines import is_blank, parse_raw_post
from tagtide.functions.times import (
    day_of,
    end_of_day,
    start_of_day,
    parse_date,
    parse_post_time,
)
from tagtide.plans.rows import with_column_computed_once
from tagtide.schemas import POST_COLUMNS

# Source paths of the flat columns that come from nested fields.
_NESTED_PATHS = {
    "country_code": "place.country_code",
    "hashtags": "entities.hashtags.text",
    "user_description": "user.description",
}


def flatten(nested_posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nested posts into the nine post columns. A null parent struct yields null, and tag order is preserved."""
    return nested_posts.select(
        *keep,
        *(col(_NESTED_PATHS.get(name, name)).alias(name) for name in POST_COLUMNS)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON `line` column, adding `is_object` and the nine post columns.

    All nine columns are null if the line is not a single complete JSON object.
    """
    parsed = with_column_computed_once(lines, "post", parse_raw_post())
    expanded = parsed.select(
        *lines.columns, col("post").isNotNull().alias("is_object"), "post.*"
    )
    return flatten(expanded, keep=[*lines.columns, "is_object"])


def flatten_lines(lines: DataFrame) -> DataFrame:
    """Return one flat post per non-blank line. Lines that contain no post produce an all-null row."""
    return parse_lines(lines.select("line").where(~is_blank())).drop(
        "line", "is_object"
    )


def with_post_time(posts: DataFrame) -> DataFrame:
    """Add `post_time`, which is null if `created_at` cannot be parsed. Archived posts already have this column."""
    return (
        posts
        if "post_time" in posts.columns
        else with_column_computed_once(posts, "post_time", parse_post_time())
    )


def timed_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a valid timestamp, including `post_time` and its UTC date `post_day`."""
    timestamped = with_post_time(posts).where(col("post_time").isNotNull())
    return (
        timestamped
        if "post_day" in posts.columns
        else timestamped.withColumn("post_day", day_of("post_time"))
    )


def located_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a valid timestamp and a non-null country code. Empty country codes are kept."""
    return timed_posts(posts.where(col("country_code").isNotNull()))


def filter_by_date_range(
    df: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Return rows whose `post_day` is between `start` and `end`, inclusive."""
    return df.where(col("post_day").between(parse_date(start), parse_date(end)))


def filter_by_local_date_range(
    df: DataFrame, start: date | str, end: date | str, time_zone: str
) -> DataFrame:
    """Like `filter_by_date_range`, but in `time_zone`. Archive reads are pruned to UTC days overlapping the range."""
    start_ts = start_of_day(parse_date(start), time_zone)
    end_ts = end_of_day(parse_date(end), time_zone)
    return df.where(
        col("post_day").between(day_of(start_ts), day_of(end_ts))
        & col("post_time").between(start_ts, end_ts)
    )
