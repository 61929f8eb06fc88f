"""Change data capture for posts. Each update has (update_id, received_at, is_deleted) and the post's full new state.

The latest update for an id replaces all rows with that id with a single row, or removes them if it is a delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, when

from tagtide.functions.tags import has_tags
from tagtide.functions.times import week_of
from tagtide.operators.hashtags import rank_hashtags
from tagtide.operators.posts import located_posts
from tagtide.operators.weekly import WEEK_AND_COUNTRY, WEEKLY_TOPICS
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.ranking import top_k_per_group

UPDATE_COLUMNS = ("update_id", "received_at", "is_deleted")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per id by `received_at`, breaking ties by highest `update_id`. Deletes are retained."""
    return top_k_per_group(
        updates, ["id"], [desc("received_at"), desc("update_id")], 1
    ).drop("rank")


def restate_weekly_reports(
    posts: DataFrame, updates: DataFrame, k: int = WEEKLY_TOPICS
) -> DataFrame:
    """Return the ranks in the weekly top `k` whose tag or count changes when the updates are applied.

    The old and new states are both counted with one scan of the posts and one shuffle of their tags.
    """
    columns = ["id", "created_at", "country_code", "hashtags"]
    latest = checkpoint(latest_updates(updates.select(*UPDATE_COLUMNS, *columns)))
    existing = lookup_join(
        posts.where(has_tags()).select(columns),
        latest.select("id", "is_deleted"),
        "id",
        "left",
    )
    versions = existing.select(
        *columns, lit(True).alias("old"), col("is_deleted").isNull().alias("new")
    )
    versions = versions.union(
        latest.frame.where(~col("is_deleted")).select(*columns, lit(False), lit(True))
    )

    counts = (
        located_posts(versions)
        .withColumn("week_start", week_of("post_time"))
        .withColumn("hashtag", explode("hashtags"))
        .groupBy(*WEEK_AND_COUNTRY, "hashtag")
        .agg(count_if("old").alias("old"), count_if("new").alias("new"))
        .unpivot([*WEEK_AND_COUNTRY, "hashtag"], ["old", "new"], "state", "count")
        .where(col("count") > 0)
    )
    pivot_exprs = [
        F.max(when(col("state") == state, col(column))).alias(f"{state}_{column}")
        for state in ("old", "new")
        for column in ("hashtag", "count")
    ]
    return (
        rank_hashtags(counts, ["state", *WEEK_AND_COUNTRY], k)
        .groupBy(*WEEK_AND_COUNTRY, "rank")
        .agg(*pivot_exprs)
        .where(
            "old_hashtag IS DISTINCT FROM new_hashtag OR old_count IS DISTINCT FROM new_count"
        )
    )
