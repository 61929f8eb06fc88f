"""Reports by country, day and week."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import reports
from tagtide.operators import countries, requests, updates, weekly
from tagtide.plans.checkpoints import scratch_folder
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import (
    RANGE_END,
    RANGE_START,
    REPORT_ZONE,
    WEEK_START,
    table,
    table_path,
)

SERIES_START = "12/25/2023"
SERIES_END = "02/04/2024"

_DATE = r"CASE WHEN regexp_full_match({0}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({0}, '%m/%d/%Y')::DATE END"
_REQUESTED_RANGES = f"""ranges AS (
    SELECT request_id, {_DATE.format("start_date")} AS first_day, {_DATE.format("end_date")} AS last_day
    FROM report_requests)"""


def weekly_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag per country for the reporting week, before filtering to the top five."""
    return weekly.weekly_topic_counts(table(spark, data_dir, "posts"), WEEK_START)


WEEKLY_TOPIC_COUNTS_SQL = f"""
    WITH {sql.located_ctes()}
    SELECT country_code AS country, hashtag AS topic, count(*) AS tweet_count FROM located_uses
    WHERE post_time BETWEEN TIMESTAMP '2024-01-08' AND TIMESTAMP '2024-01-14' GROUP BY ALL"""


def weekly_top_topics_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per country and calendar week, and write one CSV file per week."""
    return reports.all_weekly_reports(
        spark, table_path(data_dir, "posts"), scratch_folder(spark, "weeks")
    )


WEEKLY_TOP_TOPICS_ALL_WEEKS_SQL = (
    f"WITH {sql.weekly_top_cte()} SELECT * FROM weekly_top"
)


def rolling_week_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per country over a seven-day window that slides daily."""
    return weekly.rolling_week_top_hashtags(table(spark, data_dir, "posts"))


ROLLING_WEEK_TOP_HASHTAGS_SQL = f"""
    WITH {sql.located_ctes()},
    windows AS (SELECT post_day - unnest(range(7))::INT AS start_day, country_code, hashtag FROM located_uses)
    SELECT start_day, country_code,
        (row_number() OVER (PARTITION BY start_day, country_code ORDER BY {sql.BY_COUNT}))::INT AS rank, hashtag, count
    FROM (SELECT *, count(*) AS count FROM windows GROUP BY ALL) QUALIFY rank <= 5"""


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hashtags with the largest week-over-week gain per week and country."""
    return weekly.rising_hashtags(table(spark, data_dir, "posts"))


RISING_HASHTAGS_SQL = f"""
    WITH {sql.located_ctes()},
    counts AS (
        SELECT week_start, country_code, hashtag, count(*) AS count
        FROM located_uses WHERE hashtag IS NOT NULL GROUP BY ALL),
    gains AS (
        SELECT now.*, coalesce(past.count, 0) AS previous_count, now.count - previous_count AS gain
        FROM counts AS now LEFT JOIN counts AS past ON past.week_start = now.week_start - 7
            AND past.country_code = now.country_code AND past.hashtag = now.hashtag)
    SELECT week_start, country_code,
        (row_number() OVER (PARTITION BY week_start, country_code ORDER BY gain DESC, hashtag))::INT AS rank,
        hashtag, count, previous_count, gain
    FROM gains WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM counts) QUALIFY rank <= 5"""


def top_topic_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive weeks each hashtag stays in a country's top five."""
    return weekly.top_topic_streaks(table(spark, data_dir, "posts"))


TOP_TOPIC_STREAKS_SQL = f"""
    WITH {sql.weekly_top_cte()},
    starts AS (
        SELECT *, if(lag(week_start) OVER tag = week_start - 7, NULL, week_start) AS opens FROM weekly_top
        WINDOW tag AS (PARTITION BY country_code, hashtag ORDER BY week_start)),
    streaks AS (
        SELECT *, max(opens) OVER (PARTITION BY country_code, hashtag ORDER BY week_start) AS first_week FROM starts)
    SELECT country_code, hashtag, first_week,
        count(*)::INT AS weeks, min(rank) AS best_rank, sum(count)::BIGINT AS count
    FROM streaks GROUP BY ALL"""


def restate_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top-five report rows that change after applying post updates."""
    return updates.restate_weekly_reports(
        table(spark, data_dir, "posts"), table(spark, data_dir, "post_updates")
    )


RESTATE_WEEKLY_REPORTS_SQL = f"""
    WITH {sql.UPDATED_POSTS}, {sql.weekly_top_cte("posts", "published")}, {sql.weekly_top_cte("updated", "restated")}
    SELECT week_start, country_code, rank, published.hashtag AS old_hashtag, published.count AS old_count,
        restated.hashtag AS new_hashtag, restated.count AS new_count
    FROM published FULL JOIN restated USING (week_start, country_code, rank)
    WHERE old_hashtag IS DISTINCT FROM new_hashtag OR old_count IS DISTINCT FROM new_count"""


def country_counts_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with more than 50 posts in each requested date range. Invalid requests are quarantined."""
    posts_path = table_path(data_dir, "posts")
    requests_path = table_path(data_dir, "report_requests")
    folder = scratch_folder(spark, "requests")
    return reports.answer_country_requests(
        spark, posts_path, requests_path, f"{folder}/answers", f"{folder}/invalid"
    )


COUNTRY_COUNTS_FOR_REQUESTS_SQL = f"""
    WITH {sql.located_ctes()}, {_REQUESTED_RANGES}
    SELECT request_id, country_code, count(*) AS count
    FROM ranges JOIN located ON post_day BETWEEN first_day AND last_day GROUP BY ALL HAVING count(*) > 50"""


def top_hashtags_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global top 20 hashtags for each requested date range."""
    report_requests = table(spark, data_dir, "report_requests")
    return requests.top_hashtags_for_requests(
        table(spark, data_dir, "posts"), report_requests
    )


TOP_HASHTAGS_FOR_REQUESTS_SQL = f"""
    WITH {sql.dated_cte()}, {_REQUESTED_RANGES},
    counts AS (
        SELECT request_id, hashtag, count(*) AS count
        FROM ranges JOIN (SELECT post_day, unnest(hashtags) AS hashtag FROM dated)
            ON post_day BETWEEN first_day AND last_day
        GROUP BY ALL)
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY {sql.BY_COUNT}))::INT AS rank,
        hashtag, count
    FROM counts QUALIFY rank <= 20"""


def country_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily series of post counts per country, with trailing seven-day totals."""
    return countries.country_daily_series(
        table(spark, data_dir, "posts"), SERIES_START, SERIES_END
    )


COUNTRY_DAILY_SERIES_SQL = f"""
    WITH {sql.located_ctes()},
    counts AS (
        SELECT country_code, post_day, count(*) AS count FROM located
        WHERE post_day BETWEEN DATE '2023-12-25' AND DATE '2024-02-04' GROUP BY ALL),
    grid AS (
        SELECT country_code, DATE '2023-12-25' + unnest(range(42))::INT AS post_day
        FROM (SELECT DISTINCT country_code FROM counts)),
    series AS (SELECT grid.*, coalesce(count, 0) AS count FROM grid LEFT JOIN counts USING (country_code, post_day))
    SELECT *,
        (sum(count) OVER (PARTITION BY country_code ORDER BY post_day ROWS 6 PRECEDING))::BIGINT AS trailing_count,
        count / greatest(sum(count) OVER (PARTITION BY post_day), 1) AS share
    FROM series"""


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cosine similarity of countries' hashtag counts."""
    return countries.similar_countries(table(spark, data_dir, "posts"))


SIMILAR_COUNTRIES_SQL = """
    WITH profiles AS (
        SELECT country_code, hashtag, count(*) / sqrt(sum(count(*) ^ 2) OVER (PARTITION BY country_code)) AS weight
        FROM (SELECT country_code, unnest(hashtags) AS hashtag FROM posts)
        WHERE hashtag IS NOT NULL GROUP BY country_code, hashtag)
    SELECT a.country_code AS country_a, b.country_code AS country_b,
        count(*) AS shared_tags, sum(a.weight * b.weight) AS cosine
    FROM profiles a JOIN profiles b ON a.hashtag = b.hashtag AND a.country_code < b.country_code GROUP BY ALL"""


def country_posting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by country, weekday and hour in the reporting time zone."""
    input_path = table_path(data_dir, "posts")
    output_path = scratch_folder(spark, "hours")
    return reports.country_posting_hours(
        spark, input_path, RANGE_START, RANGE_END, REPORT_ZONE, output_path
    )


# A fixed offset is safe here because REPORT_ZONE is UTC-03:30 for the entire date range.
COUNTRY_POSTING_HOURS_SQL = f"""
    WITH {sql.located_ctes()},
    counts AS (
        SELECT country_code, isodow(clock) AS weekday, hour(clock) AS hour, count(*) AS count
        FROM (SELECT country_code, post_time - INTERVAL 210 MINUTES AS clock FROM located)
        WHERE clock::DATE BETWEEN strptime('{RANGE_START}', '%m/%d/%Y') AND strptime('{RANGE_END}', '%m/%d/%Y')
        GROUP BY ALL),
    totals AS (SELECT country_code, sum(count) AS total FROM counts GROUP BY 1 HAVING total > 50),
    grid AS (
        SELECT country_code, total, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
        FROM (SELECT *, unnest(range(168)) AS slot FROM totals))
    SELECT country_code, grid.weekday, grid.hour, coalesce(count, 0) AS count, coalesce(count, 0) / total AS share
    FROM grid LEFT JOIN counts USING (country_code, weekday, hour)"""
