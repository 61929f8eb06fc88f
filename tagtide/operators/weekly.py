"""Weekly top hashtags per country. A calendar week is seven full UTC days starting on Monday."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    unix_date,
)

from tagtide.functions.times import start_of_day, parse_date, week_of
from tagtide.operators.hashtags import (
    prune_top_k_candidates,
    count_hashtags,
    rank_hashtags,
)
from tagtide.operators.posts import located_posts, filter_by_local_date_range
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.ranking import top_k_per_group

WEEKLY_TOPICS = 5
WEEK_AND_COUNTRY = ("week_start", "country_code")


def weekly_topic_counts(
    posts: DataFrame,
    start_date: date | str,
    full_last_day: bool = False,
    time_zone: str = "UTC",
) -> DataFrame:
    """Count hashtags per country for the week beginning on `start_date`, as (country, topic, tweet_count).

    By default the week ends at 00:00:00 (inclusive) on its seventh day, matching the definition of the
    single-week report. Set `full_last_day` to cover seven full days. Day boundaries use `time_zone` in both cases.
    """
    first_day = parse_date(start_date)
    last_day = first_day + timedelta(days=6)
    week_posts = filter_by_local_date_range(
        located_posts(posts), first_day, last_day, time_zone
    )
    if not full_last_day:
        week_posts = week_posts.where(
            col("post_time") <= start_of_day(last_day, time_zone)
        )
    return count_hashtags(week_posts, "country_code").toDF(
        "country", "topic", "tweet_count"
    )


def weekly_top_topics(
    posts: DataFrame,
    start_date: date | str,
    k: int = WEEKLY_TOPICS,
    full_last_day: bool = False,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return the top `k` rows of `weekly_topic_counts` per country. Ties sort by topic code point, nulls first."""
    counts = weekly_topic_counts(posts, start_date, full_last_day, time_zone)
    return top_k_per_group(counts, ["country"], [desc("tweet_count"), "topic"], k).drop(
        "rank"
    )


def counts_by_week(posts: DataFrame) -> DataFrame:
    """Count hashtags per calendar week and country, as (week_start, country_code, hashtag, count)."""
    return count_hashtags(
        located_posts(posts), week_of("post_time").alias("week_start"), "country_code"
    )


def top_hashtags_by_week(posts: DataFrame, k: int = WEEKLY_TOPICS) -> DataFrame:
    """Return the top `k` hashtags per calendar week and country."""
    return rank_hashtags(counts_by_week(posts), WEEK_AND_COUNTRY, k)


def rolling_week_top_hashtags(posts: DataFrame, k: int = WEEKLY_TOPICS) -> DataFrame:
    """Return the top `k` hashtags per country for the seven-day window beginning on each `start_day`."""
    daily_counts = prune_top_k_candidates(
        count_hashtags(located_posts(posts), "post_day", "country_code"),
        ["country_code"],
        k,
    )
    # Repartition before exploding each day into its seven windows, so only a seventh of the rows are shuffled.
    counts = (
        daily_counts.repartition("country_code", "hashtag")
        .withColumn("days_back", explode(lit(list(range(7)))))
        .groupBy(
            date_sub("post_day", "days_back").alias("start_day"),
            "country_code",
            "hashtag",
        )
        .agg(F.sum("count").alias("count"))
    )
    return rank_hashtags(counts, ["start_day", "country_code"], k)


def rising_hashtags(posts: DataFrame, k: int = WEEKLY_TOPICS) -> DataFrame:
    """Return each country's top `k` non-null hashtags by week-over-week gain, for every week after the first."""
    day_number = unix_date("week_start")
    previous_week_window = (
        Window.partitionBy("country_code", "hashtag")
        .orderBy(day_number)
        .rangeBetween(-7, -7)
    )
    gains = (
        counts_by_week(posts)
        .where(col("hashtag").isNotNull())
        .withColumn(
            "previous_count",
            coalesce(F.sum("count").over(previous_week_window), lit(0)),
        )
        .withColumn("gain", col("count") - col("previous_count"))
        .where(col("gain") > 0)
    )
    # Every hashtag in the first week has a positive gain, so that week can be derived from the small top-k result.
    top_gains = checkpoint(
        top_k_per_group(gains, WEEK_AND_COUNTRY, [desc("gain"), "hashtag"], k),
        first_week=F.min(day_number),
    )
    return top_gains.frame.where(
        day_number > lit(top_gains.metrics["first_week"])
    ).select(*WEEK_AND_COUNTRY, "rank", "hashtag", "count", "previous_count", "gain")


def top_topic_streaks(posts: DataFrame, k: int = WEEKLY_TOPICS) -> DataFrame:
    """Find streaks of consecutive weeks in which a hashtag stays in a country's top `k`."""
    week_row_number = row_number().over(
        Window.partitionBy("country_code", "hashtag").orderBy("week_start")
    )
    return (
        top_hashtags_by_week(posts, k)
        .withColumn("streak", date_sub("week_start", 7 * week_row_number))
        .groupBy("country_code", "hashtag", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            count("*").cast("int").alias("weeks"),
            F.min("rank").alias("best_rank"),
            F.sum("count").alias("count"),
        )
        .drop("streak")
    )
