"""Seven-day forecast of daily post volume per country."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    log,
    map_from_entries,
    median,
    percentile,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tagtide.functions.numbers import safe_divide, total
from tagtide.functions.times import parse_date
from tagtide.operators.countries import daily_country_counts
from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join

# Exponential decay factor per week of history. It is halved for a country with BUSY_DAILY_POSTS posts per day,
# since high-volume counts are less noisy and need less smoothing.
WEEKLY_DECAY = 0.8
BUSY_DAILY_POSTS = 400
# Daily volume at which a country's weekly seasonality and the global seasonality are weighted equally.
CREDIBLE_DAILY_POSTS = 15
# Ratio between a daily count and its centered 7-day median at which the count gets half weight.
SPIKE_FACTOR = 5


def forecast_country_volume(posts: DataFrame, first_day: date | str) -> DataFrame:
    """Return (country_code, post_day, actual, forecast) for the seven days from `first_day`, fitted on earlier days.

    Each forecast is a weighted mean of the same weekday in earlier weeks, scaled by the median global growth rate.
    Estimates for low-volume countries are shrunk towards their share of the global count, which is less noisy.
    Transient spikes, such as bursts of duplicate posts, are down-weighted, while level shifts are assumed to persist.
    """
    first_day = parse_date(first_day)
    last_day = first_day + timedelta(days=6)
    daily_counts = _daily_counts(posts, first_day, last_day)
    global_counts = _global_daily_counts(daily_counts.frame, first_day)
    # Shrink the growth factor towards 1 when it is estimated from few days.
    growth = (global_counts.metrics["growth"] or 1.0) ** (
        global_counts.metrics["days"] / (global_counts.metrics["days"] + 7)
    )

    country_stats = daily_counts.frame.groupBy("country_code").agg(
        safe_divide(F.sum("recent"), lit(daily_counts.metrics["recent"])).alias(
            "share"
        ),
        F.max("typical").alias("typical"),
        map_from_entries(collect_list(struct("post_day", "count"))).alias("by_day"),
    )
    forecast_day = explode(sequence(lit(first_day), lit(last_day)))
    forecast_inputs = lookup_join(
        country_stats.dropna(subset=["typical"]).withColumn("post_day", forecast_day),
        global_counts,
        "post_day",
        "left",
    )

    actual, past_count = (
        coalesce(try_element_at("by_day", day_col), lit(0))
        for day_col in ("post_day", "past_day")
    )
    baseline = col("share") * col("worldwide")
    credibility = baseline / (baseline + CREDIBLE_DAILY_POSTS)
    estimate = (
        credibility * past_count + (1 - credibility) * baseline
    ) * growth ** col("weeks_back")
    weight = (WEEKLY_DECAY / (1 + col("typical") / BUSY_DAILY_POSTS)) ** col(
        "weeks_back"
    )
    forecast = bround(safe_divide(F.sum(weight * estimate), F.sum(weight)), 6)
    actual = actual.cast("long").alias("actual")
    return forecast_inputs.groupBy("country_code", "post_day", actual).agg(
        forecast.alias("forecast")
    )


def _daily_counts(posts: DataFrame, first_day: date, last_day: date) -> Measured:
    """Return daily counts with each country's historical median (`typical`) and a time-decayed count (`recent`).

    To dampen outliers, each historical count is blended with the centered rolling median of historical counts. Its
    weight falls smoothly as the two diverge. A sustained level shift also moves the median, so it is fully preserved.
    """
    count = col("count")
    age_days = datediff(lit(first_day), "post_day")
    rolling_window = (
        Window.partitionBy("country_code")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-3, 3)
    )
    weight = 0.5 ** (log(float(SPIKE_FACTOR), (count + 1) / (col("level") + 1)) ** 4)
    return checkpoint(
        daily_country_counts(posts)
        .where(col("post_day") <= last_day)
        .withColumn(
            "typical",
            median(when(age_days > 0, count)).over(Window.partitionBy("country_code")),
        )
        .withColumn(
            "level", percentile(when(age_days > 0, count), 0.5).over(rolling_window)
        )
        .withColumn(
            "count",
            when(age_days > 0, weight * count + (1 - weight) * col("level")).otherwise(
                count
            ),
        )
        .withColumn(
            "recent", when(age_days > 0, count * WEEKLY_DECAY ** (age_days / 7))
        ),
        recent=total("recent"),
    )


def _global_daily_counts(daily_counts: DataFrame, first_day: date) -> Measured:
    """Return the global total for each `past_day`, paired with the forecast `post_day` on the same weekday."""
    week_lag_window = Window.orderBy(unix_date("past_day")).rangeBetween(-7, -7)
    return checkpoint(
        daily_counts.where(col("post_day") < first_day)
        .groupBy(col("post_day").alias("past_day"))
        .agg(F.sum("count").alias("worldwide"))
        .withColumn(
            "growth", col("worldwide") / F.sum("worldwide").over(week_lag_window)
        )
        .withColumn(
            "weeks_back", ceil(datediff(lit(first_day), "past_day") / 7).cast("int")
        )
        .withColumn("post_day", date_add("past_day", 7 * col("weeks_back"))),
        growth=median("growth"),
        days=F.count("growth"),
    )
