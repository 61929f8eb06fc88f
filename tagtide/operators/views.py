"""SQL views over posts for ad hoc queries that the operators do not cover."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.times import day_of
from tagtide.operators.posts import with_post_time
from tagtide.operators.topics import assign_topics

FLAT_POSTS_VIEW = "flat_posts"
TOPIC_POSTS_VIEW = "posts_with_topic"

# Each topic's share of all posts between the dates :start and :end.
TOPIC_SHARES_QUERY = f"""
    SELECT topic,
           count(*) AS row_count,
           count(DISTINCT country_code) AS countries,
           count(*) / (SELECT count(*) FROM {FLAT_POSTS_VIEW} WHERE post_day BETWEEN :start AND :end) AS share
    FROM {TOPIC_POSTS_VIEW}
    WHERE post_day BETWEEN :start AND :end
    GROUP BY topic
"""


def register_views(posts: DataFrame, topic_posts: DataFrame | None = None) -> None:
    """Register flat posts and topic posts as temporary views, both with `post_time` and `post_day`.

    If `topic_posts` is omitted, topics are assigned from the top hashtags in `posts`.
    """
    topic_posts = assign_topics(posts) if topic_posts is None else topic_posts
    for view_name, df in ((FLAT_POSTS_VIEW, posts), (TOPIC_POSTS_VIEW, topic_posts)):
        timestamped = with_post_time(df)
        view_df = (
            timestamped
            if "post_day" in df.columns
            else timestamped.withColumn("post_day", day_of("post_time"))
        )
        view_df.createOrReplaceTempView(view_name)


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a parameterized query against the views. Values are bound to `:name` markers and never parsed as SQL."""
    return spark.sql(query, args=dict(parameters or {}))
