"""Queries for hashtags and the topics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tagtide.functions.times import parse_date
from tagtide.jobs import reports
from tagtide.operators import authors, engagement, hashtags, topics, trends, views
from tagtide.plans.checkpoints import scratch_folder
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import table, table_path
from tagtide.sources.posts import write_parquet

QUESTION_START = "01/02/2024"
QUESTION_END = "01/29/2024"


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per hashtag occurrence. Files are sorted by hashtag to enable data skipping."""
    occurrences = hashtags.hashtag_occurrences(table(spark, data_dir, "posts"))
    return write_parquet(
        occurrences.sortWithinPartitions("hashtag"),
        scratch_folder(spark, "occurrences"),
    )


HASHTAG_OCCURRENCES_SQL = f"""
    WITH {sql.dated_cte()}
    SELECT unnest(hashtags) AS hashtag, id, unnest(range(len(hashtags)))::INT AS tag_index, country_code, post_time
    FROM dated"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, rows and distinct posts per hashtag."""
    return hashtags.hashtag_counts(table(spark, data_dir, "posts"))


HASHTAG_COUNTS_SQL = """
    SELECT hashtag, count(*) AS count, count(DISTINCT row_key) AS row_count, count(DISTINCT id) AS post_count
    FROM (SELECT row_key, id, unnest(hashtags) AS hashtag FROM (SELECT row_number() OVER () AS row_key, * FROM posts))
    GROUP BY hashtag"""


def top_hashtag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top 20 hashtags as a single comma-separated string."""
    return hashtags.format_hashtag_list(
        hashtags.top_hashtags(table(spark, data_dir, "posts"))
    )


TOP_HASHTAG_LIST_SQL = f"""
    WITH {sql.ranked_tags_cte()}
    SELECT coalesce(string_agg(coalesce(hashtag, 'null'), ', ' ORDER BY rank), '') AS hashtags
    FROM ranked WHERE rank <= 20"""


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags case-insensitively and report the most common spelling of each."""
    return hashtags.hashtag_spellings(table(spark, data_dir, "posts"))


HASHTAG_SPELLINGS_SQL = f"""
    WITH {sql.ranked_tags_cte()}
    SELECT lower(hashtag) AS lower_tag, sum(count)::BIGINT AS count, count(*) AS spellings,
        arg_min(hashtag, rank) AS main_spelling, max(count) AS main_count
    FROM ranked WHERE hashtag IS NOT NULL GROUP BY 1"""


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly spikes in hashtag usage relative to the preceding 24 hours."""
    return trends.hashtag_bursts(table(spark, data_dir, "posts"))


HASHTAG_BURSTS_SQL = f"""
    WITH {sql.dated_cte()},
    hourly AS (
        SELECT hashtag, date_trunc('hour', post_time) AS hour_start, count(*) AS count
        FROM (SELECT post_time, unnest(hashtags) AS hashtag FROM dated)
        WHERE hashtag IS NOT NULL AND post_time IS NOT NULL GROUP BY ALL)
    SELECT now.hashtag, now.hour_start, now.count, coalesce(sum(past.count), 0)::BIGINT AS prior_count
    FROM hourly AS now LEFT JOIN hourly AS past ON past.hashtag = now.hashtag
        AND past.hour_start < now.hour_start AND past.hour_start >= now.hour_start - INTERVAL 24 HOUR
    GROUP BY 1, 2, 3 HAVING now.count >= 3 AND 24 * now.count > 5 * prior_count"""


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each multi-country hashtag first appeared and how long it took to reach other countries."""
    return trends.hashtag_spread(table(spark, data_dir, "posts"))


HASHTAG_SPREAD_SQL = f"""
    WITH {sql.located_ctes()},
    firsts AS (
        SELECT hashtag, country_code, min(post_time) AS first_time, count(*) AS count
        FROM located_uses WHERE hashtag IS NOT NULL GROUP BY ALL)
    SELECT hashtag, country_code,
        (row_number() OVER (PARTITION BY hashtag ORDER BY first_time, country_code))::INT AS arrival, first_time,
        date_diff('second', min(first_time) OVER (PARTITION BY hashtag), first_time) AS lag_seconds, count
    FROM firsts QUALIFY count(*) OVER (PARTITION BY hashtag) > 1"""


def topic_post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that are assigned a topic."""
    return topics.assign_topics(table(spark, data_dir, "posts")).agg(
        count("*").alias("row_count")
    )


TOPIC_POST_COUNT_SQL = (
    f"WITH {sql.assigned_topics_ctes()} SELECT count(*) AS row_count FROM assigned"
)


def assign_local_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to posts using the top 20 hashtags of each post's country."""
    return topics.assign_local_topics(table(spark, data_dir, "posts"))


ASSIGN_LOCAL_TOPICS_SQL = f"""
    WITH counts AS (
        SELECT country_code, hashtag, count(*) AS count
        FROM (SELECT country_code, unnest(hashtags) AS hashtag FROM posts) GROUP BY ALL),
    lists AS (SELECT country_code, list(hashtag ORDER BY {sql.BY_COUNT})[1:20] AS topics FROM counts GROUP BY 1)
    SELECT id, country_code, list_filter(hashtags, lambda tag: list_contains(topics, tag))[1] AS topic,
        list_position(topics, topic)::INT AS topic_rank
    FROM posts JOIN lists USING (country_code) WHERE topic IS NOT NULL"""


def topic_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that would be assigned a topic at different topic list sizes."""
    return topics.topic_coverage_curve(table(spark, data_dir, "posts"))


TOPIC_COVERAGE_CURVE_SQL = f"""
    WITH {sql.ranked_tags_cte()},
    sizes AS (SELECT unnest([5, 10, 20, 50, 100, 1000, 10000]) AS k),
    uses AS MATERIALIZED (
        SELECT row_key, unnest(hashtags) AS hashtag, generate_subscripts(hashtags, 1) AS place
        FROM (SELECT row_number() OVER () AS row_key, hashtags FROM posts)),
    tagged AS (SELECT greatest(count(DISTINCT row_key), 1) FROM uses WHERE hashtag IS NOT NULL),
    given AS (
        SELECT k, arg_min(hashtag, place) AS topic
        FROM uses JOIN ranked USING (hashtag) JOIN sizes ON rank <= k GROUP BY k, row_key)
    SELECT k, count(topic) AS covered_rows, count(DISTINCT topic) AS topics,
        count(topic) / (FROM tagged) AS covered_share
    FROM sizes LEFT JOIN given USING (k) GROUP BY k"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of posts in a date range with a parameterized SQL query."""
    dates = {"start": parse_date(QUESTION_START), "end": parse_date(QUESTION_END)}
    return reports.answer_question(
        spark, table_path(data_dir, "posts"), views.TOPIC_SHARES_QUERY, dates
    )


SQL_OVER_VIEWS_SQL = f"""
    WITH {sql.dated_cte()},
    in_range AS (SELECT * FROM dated WHERE post_day BETWEEN DATE '2024-01-02' AND DATE '2024-01-29'),
    {sql.assigned_topics_ctes("in_range", history="posts")}
    SELECT topic, count(*) AS row_count, count(DISTINCT country_code) AS countries,
        count(*) / (SELECT count(*) FROM in_range) AS share
    FROM assigned GROUP BY topic"""


def topic_country_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic posts by topic, country and week, including all cube subtotals."""
    return topics.topic_country_week_totals(
        topics.assign_topics(table(spark, data_dir, "posts"))
    )


TOPIC_COUNTRY_WEEK_TOTALS_SQL = f"""
    WITH {sql.assigned_topics_ctes()}, {sql.dated_cte("assigned")}
    SELECT grouping(topic, country_code, week_start)::INT AS level, topic, country_code, week_start,
        count(*) AS row_count, count(DISTINCT id) AS post_count
    FROM dated WHERE post_time IS NOT NULL GROUP BY CUBE (topic, country_code, week_start) HAVING count(*) > 0"""


def weekly_topic_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most reposted posts per topic and week."""
    return engagement.weekly_topic_top_posts(
        topics.assign_topics(table(spark, data_dir, "posts"))
    )


WEEKLY_TOPIC_TOP_POSTS_SQL = f"""
    WITH {sql.assigned_topics_ctes()}, {sql.dated_cte("assigned")},
    peaks AS (
        SELECT * FROM dated WHERE post_time IS NOT NULL AND id IS NOT NULL AND retweet_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY week_start, topic, id ORDER BY retweet_count DESC, text NULLS LAST) = 1)
    SELECT week_start, topic,
        (row_number() OVER (PARTITION BY week_start, topic ORDER BY retweet_count DESC, id))::INT AS rank,
        id, retweet_count, text
    FROM peaks QUALIFY rank <= 3"""


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repost and reply metrics per topic."""
    return engagement.topic_engagement(
        topics.assign_topics(table(spark, data_dir, "posts"))
    )


TOPIC_ENGAGEMENT_SQL = f"""
    WITH {sql.assigned_topics_ctes()},
    totals AS (
        SELECT topic, count(*) AS row_count, coalesce(sum(retweet_count), 0)::BIGINT AS retweets,
            coalesce(sum(reply_count), 0)::BIGINT AS replies, count(retweet_count) AS n,
            list(retweet_count ORDER BY retweet_count NULLS LAST) AS rising
        FROM assigned GROUP BY topic)
    SELECT topic, row_count, retweets, replies,
        rising[(n + 1) // 2] AS median_retweets, rising[(99 * n + 99) // 100] AS p99_retweets
    FROM totals"""


def hashtag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's distinct author count and its top author's share of usage."""
    return authors.author_concentration(table(spark, data_dir, "raw_posts"))


HASHTAG_AUTHOR_CONCENTRATION_SQL = """
    WITH counts AS (
        SELECT entry.text AS hashtag, author, count(DISTINCT id) AS count
        FROM (SELECT id, "user".screen_name AS author, unnest(entities.hashtags) AS entry FROM raw_posts)
        WHERE id IS NOT NULL AND author IS NOT NULL AND entry.text IS NOT NULL GROUP BY 1, 2)
    SELECT hashtag, sum(count)::BIGINT AS uses, count(*) AS authors,
        first(author ORDER BY count DESC, author) AS top_author, max(count) / sum(count) AS top_share,
        pow(sum(count), 2) / sum(count * count) AS effective_authors
    FROM counts GROUP BY hashtag"""
