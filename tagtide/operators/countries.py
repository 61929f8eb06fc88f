"""Country-level post aggregations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    from_utc_timestamp,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_element_at,
    unix_seconds,
    weekday,
)

from tagtide.functions.numbers import safe_divide
from tagtide.functions.times import HOUR_SECONDS, day_of, parse_date
from tagtide.operators.hashtags import count_named_hashtags
from tagtide.operators.posts import (
    located_posts,
    filter_by_date_range,
    filter_by_local_date_range,
)
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.matrix import WeightMatrix
from tagtide.plans.ranking import number_rows

# A country is reported only if its post count exceeds this threshold.
REPORT_THRESHOLD = 50


def country_counts(
    posts: DataFrame,
    start: date | str,
    end: date | str,
    more_than: int = REPORT_THRESHOLD,
    time_zone: str = "UTC",
) -> DataFrame:
    """Count posts per country from `start` to `end` inclusive, keeping countries above the threshold.

    Day boundaries are evaluated in `time_zone`.
    """
    counts = (
        filter_by_local_date_range(located_posts(posts), start, end, time_zone)
        .groupBy("country_code")
        .count()
    )
    return counts.where(col("count") > more_than)


def daily_country_counts(posts: DataFrame) -> DataFrame:
    """Posts per UTC day and country: (post_day, country_code, count)."""
    return located_posts(posts).groupBy("post_day", "country_code").count()


def fill_missing_days(daily_counts: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per input country and day from `start` to `end`, filling missing counts with 0."""
    counts_by_day = map_from_entries(collect_list(struct("post_day", "count")))
    days = sequence(lit(start), lit(end))
    return (
        daily_counts.groupBy("country_code")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("post_day", explode(days))
        .withColumn("count", coalesce(try_element_at("by_day", "post_day"), lit(0)))
        .drop("by_day")
    )


def country_daily_series(
    posts: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Build a gap-filled daily series per country with rolling seven-day totals and its share of each day's posts."""
    start, end = parse_date(start), parse_date(end)
    series = fill_missing_days(
        filter_by_date_range(daily_country_counts(posts), start, end), start, end
    )
    trailing_window = (
        Window.partitionBy("country_code").orderBy("post_day").rowsBetween(-6, 0)
    )
    return series.withColumn(
        "trailing_count", F.sum("count").over(trailing_window)
    ).withColumn(
        "share",
        safe_divide("count", F.sum("count").over(Window.partitionBy("post_day"))),
    )


def similar_countries(posts: DataFrame) -> DataFrame:
    """Compute the cosine similarity of full hashtag count vectors for each country pair sharing a non-null tag.

    Dot products are computed by multiplying the country-by-tag matrix by its transpose, so country
    pairs are materialized only in the result rather than once per tag.
    """
    posts_with_country = posts.where(col("country_code").isNotNull())
    profiles = checkpoint(
        count_named_hashtags(posts_with_country, "country_code").select(
            "country_code",
            "hashtag",
            col("count").cast("double").alias("uses"),
            (F.count("*").over(Window.partitionBy("hashtag")) > 1).alias("is_shared"),
        )
    ).frame
    norms = profiles.groupBy("country_code").agg(
        sqrt(F.sum(col("uses") ** 2)).alias("length")
    )
    countries = number_rows(norms, ["country_code"], "number")

    shared_tags = lookup_join(profiles.where("is_shared"), countries, "country_code")
    matrix = WeightMatrix.pack(
        shared_tags, ["hashtag"], "number", "uses", countries.rows
    )
    overlap_template = "struct(count(weights[{slot}]) AS shared_tags, sum(uses * weights[{slot}]) AS dot)"
    overlaps = (
        matrix.attach(shared_tags)
        .where(matrix.column_at(lit(matrix.width - 1)) > col("number"))
        .groupBy(
            col("country_code").alias("country_a"),
            col("length").alias("length_a"),
            "block",
        )
        .agg(matrix.each_slot(overlap_template).alias("overlaps"))
        .select(
            "country_a",
            "length_a",
            "block",
            posexplode("overlaps").alias("slot", "overlap"),
        )
        .select(
            "country_a",
            "length_a",
            matrix.column_at(col("slot")).alias("number"),
            "overlap.*",
        )
        .where(col("shared_tags") > 0)
    )
    cosine = least(col("dot") / (col("length_a") * col("length")), lit(1.0))
    return (
        lookup_join(overlaps, countries, "number")
        .where(col("country_a") < col("country_code"))
        .select(
            "country_a",
            col("country_code").alias("country_b"),
            "shared_tags",
            cosine.alias("cosine"),
        )
    )


def posting_hours(
    posts: DataFrame,
    start: date | str,
    end: date | str,
    time_zone: str,
    more_than: int = REPORT_THRESHOLD,
) -> DataFrame:
    """Count posts by country, weekday (1 is Monday) and hour, returning (country_code, weekday, hour, count, share).

    Days and hours are evaluated in `time_zone`, accounting for daylight saving time. Each country with more than
    `more_than` posts from `start` to `end` inclusive gets a row for all 168 hours of the week.
    """
    local_ts = from_utc_timestamp("post_time", time_zone)
    hour_of_week = 24 * weekday(day_of(local_ts)) + pmod(
        floor(unix_seconds(local_ts) / HOUR_SECONDS), lit(24)
    )
    slot = col("slot")
    count = coalesce(try_element_at("by_slot", "slot"), lit(0))
    return (
        filter_by_local_date_range(located_posts(posts), start, end, time_zone)
        .groupBy("country_code", hour_of_week.cast("int").alias("slot"))
        .count()
        .groupBy("country_code")
        .agg(
            F.sum("count").alias("all"),
            map_from_entries(collect_list(struct(slot, "count"))).alias("by_slot"),
        )
        .where(col("all") > more_than)
        .withColumn("slot", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .select(
            "country_code",
            (slot / 24 + 1).cast("int"),
            slot % 24,
            count,
            count / col("all"),
        )
        .toDF("country_code", "weekday", "hour", "count", "share")
    )
