"""Incremental weekly version of the raw-to-topics pipeline, with persisted results and a topic change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, collect_set, lit

from tagtide.functions.tags import first_tag_among, has_tags
from tagtide.functions.times import parse_date
from tagtide.operators.hashtags import TOP_HASHTAGS, count_hashtags, rank_hashtags
from tagtide.operators.posts import parse_lines
from tagtide.operators.topics import with_topic
from tagtide.schemas import POST_COLUMNS, POST_LINE
from tagtide.sources.filesystem import check_paths
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming.counts import add_counts


def refresh_topics(
    spark: SparkSession,
    input_path: str,
    folder: str,
    week_start: date | str,
    k: int = TOP_HASHTAGS,
) -> DataFrame:
    """Ingest one week of raw lines, update the ranking and the topic posts, and return the change log.

    The input is a Parquet table of (line_id, line) with only the new lines. `folder` stores the tables `tagged_posts`,
    `counts`, `rankings`, `changes` and `topic_posts`. Writes are idempotent per table and week, so an interrupted run
    can be retried, and a run for the last processed week or an earlier one is a no-op. Historical posts are read only
    if the set of topics has changed, and only the week partitions in which a post's topic changes are rewritten.
    """
    week = parse_date(week_start)
    check_paths(spark, input_path, folder, replaced=False)
    batch_id = week.toordinal()
    current_week = {str(week)}
    week_col = lit(week).alias("week_start")

    def commit_batch(
        name: str, df: DataFrame, overwrite_partitions: set[str] = frozenset()
    ) -> VersionedTable:
        table = VersionedTable.open_or_create(
            spark, f"{folder}/{name}", df.schema, "week_start"
        )
        if not table.has_batch(batch_id):
            table.replace(df, overwrite_partitions, batch_id)
        return table

    lines = spark.read.schema(POST_LINE).parquet(input_path).select("line_id", "line")
    posts = commit_batch(
        "tagged_posts",
        parse_lines(lines).where(has_tags()).select(week_col, "line_id", *POST_COLUMNS),
    )

    new_counts = count_hashtags(posts.read(current_week))
    counts = VersionedTable.open_or_create(spark, f"{folder}/counts", new_counts.schema)
    add_counts(counts, new_counts, ["count"], batch_id)
    rankings = commit_batch(
        "rankings", rank_hashtags(counts.read(), [], k).select(week_col, "*")
    )

    previous_week = max(
        (partition for partition in rankings.partitions if partition < str(week)),
        default="",
    )
    ranked_rows = rankings.read({previous_week, *current_week}).dropna().collect()
    old_topics, new_topics = (
        {row.hashtag for row in ranked_rows if (row.week_start == week) == is_new}
        for is_new in (False, True)
    )
    assignments = posts.read(current_week).withColumn(
        "old_topic", lit(None).cast("string")
    )
    if old_topics != new_topics:
        affected_posts = posts.read(posts.partitions - current_week).where(
            arrays_overlap("hashtags", lit(sorted(old_topics ^ new_topics)))
        )
        assignments = assignments.union(
            affected_posts.withColumn("old_topic", first_tag_among(sorted(old_topics)))
        )
    assignments = assignments.withColumns(
        {
            "new_topic": first_tag_among(sorted(new_topics)),
            "arrival_week": col("week_start"),
        }
    )
    candidate_changes = assignments.select(
        week_col, "line_id", "id", "old_topic", "new_topic", "arrival_week"
    )
    change_log = commit_batch(
        "changes", candidate_changes.where("old_topic IS DISTINCT FROM new_topic")
    )

    affected_weeks = set(
        map(
            str,
            change_log.read(current_week).agg(collect_set("arrival_week")).first()[0],
        )
    )
    commit_batch(
        "topic_posts",
        with_topic(posts.read(affected_weeks), sorted(new_topics)),
        overwrite_partitions=affected_weeks,
    )
    return change_log.read().drop("arrival_week")
