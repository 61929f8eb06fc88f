"""Queries that run the six standard jobs and their pipelines with file inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import chains, core
from tagtide.plans.checkpoints import scratch_folder
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import (
    RANGE_END,
    RANGE_START,
    WEEK_START,
    export_json_files,
    export_raw_files,
    table_path,
)

_COUNTRY_REPORT = """
    SELECT country_code, count(*) AS count FROM located
    WHERE post_day BETWEEN DATE '2023-12-28' AND DATE '2024-01-31' GROUP BY 1 HAVING count(*) > 50"""

_WEEKLY_REPORT = """
    SELECT country_code AS country, hashtag AS topic, count(*) AS tweet_count FROM located_uses
    WHERE post_time BETWEEN TIMESTAMP '2024-01-08' AND TIMESTAMP '2024-01-14' GROUP BY country_code, hashtag
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, hashtag NULLS FIRST) <= 5"""

_RAW_TO_OUTCOMES = f"{sql.PARSED_LINES}, {sql.assigned_topics_ctes('flat')}, {sql.labeled_ctes('assigned')}, {sql.classifier_ctes()}"


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and flatten the collector's raw lines into the nine-column post schema."""
    return core.flatten_posts(
        spark, export_raw_files(spark, data_dir), scratch_folder(spark, "flat-posts")
    ).posts


FLATTEN_POSTS_SQL = f"WITH {sql.PARSED_LINES} SELECT * FROM flat"


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags from Parquet input."""
    return core.top_hashtags(spark, table_path(data_dir, "posts")).table


TOP_HASHTAGS_SQL = f"WITH {sql.ranked_tags_cte()} SELECT * FROM ranked WHERE rank <= 20"


def top_hashtags_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hashtags from JSON Lines input."""
    return core.top_hashtags(spark, export_json_files(spark, data_dir, "posts")).table


TOP_HASHTAGS_FROM_JSON_SQL = TOP_HASHTAGS_SQL


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that contain a top-20 hashtag, using the first match as the topic."""
    return core.assign_topics(
        spark,
        export_json_files(spark, data_dir, "posts"),
        scratch_folder(spark, "topics"),
    ).posts


ASSIGN_TOPICS_SQL = f"WITH {sql.assigned_topics_ctes()} SELECT * FROM assigned"


def topic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word-frequency classifier's prediction for each test post, as written to CSV."""
    posts_path = export_json_files(spark, data_dir, "topic_posts")
    return core.topic_predictions(
        spark, posts_path, scratch_folder(spark, "predictions")
    ).predictions


TOPIC_PREDICTIONS_SQL = (
    f"WITH {sql.labeled_ctes()}, {sql.classifier_ctes()} {sql.PREDICTIONS}"
)


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with more than 50 posts in the reporting date range, as written to CSV."""
    posts_path = export_json_files(spark, data_dir, "posts")
    return core.country_counts(
        spark, posts_path, RANGE_START, RANGE_END, scratch_folder(spark, "countries")
    )


COUNTRY_COUNTS_SQL = f"WITH {sql.located_ctes()} {_COUNTRY_REPORT}"


def weekly_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per country for the reporting week, as written to CSV."""
    posts_path = export_json_files(spark, data_dir, "posts")
    return core.weekly_top_topics(
        spark, posts_path, WEEK_START, scratch_folder(spark, "week")
    )


WEEKLY_TOP_TOPICS_SQL = f"WITH {sql.located_ctes()} {_WEEKLY_REPORT}"


def raw_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the collector's raw lines through topic assignment."""
    _, topic_posts = chains.raw_to_topics(
        spark, export_raw_files(spark, data_dir), scratch_folder(spark, "run")
    )
    return topic_posts.posts


RAW_TO_TOPICS_SQL = f"WITH {sql.PARSED_LINES}, {sql.assigned_topics_ctes('flat')} SELECT * FROM assigned"


def raw_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the collector's raw lines through topic prediction."""
    return chains.raw_to_predictions(
        spark, export_raw_files(spark, data_dir), scratch_folder(spark, "run")
    ).predictions


RAW_TO_PREDICTIONS_SQL = f"WITH {_RAW_TO_OUTCOMES} {sql.PREDICTIONS}"


def resume_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the full pipeline after topic assignment, resume it and return each job's output counts."""
    raw_path = export_raw_files(spark, data_dir)
    folder = scratch_folder(spark, "run")
    for stop_after in ("assign_topics", None):
        chains.full_run(
            spark, raw_path, folder, RANGE_START, RANGE_END, WEEK_START, stop_after
        )
    return chains.run_summary(spark, folder)


RESUME_FULL_RUN_SQL = f"""
    WITH {_RAW_TO_OUTCOMES}, {sql.located_ctes("flat")}
    SELECT 'flatten_posts' AS job, count(*) AS row_count, NULL::BIGINT AS count_sum FROM flat
    UNION ALL SELECT 'top_hashtags', count(*), coalesce(sum(count), 0)::BIGINT FROM ranked WHERE rank <= 20
    UNION ALL SELECT 'assign_topics', count(*), NULL FROM assigned
    UNION ALL SELECT 'topic_predictions', count(*), NULL FROM outcomes
    UNION ALL SELECT 'country_counts', count(*), coalesce(sum(count), 0)::BIGINT FROM ({_COUNTRY_REPORT})
    UNION ALL SELECT 'weekly_top_topics', count(*), coalesce(sum(tweet_count), 0)::BIGINT FROM ({_WEEKLY_REPORT})"""
