"""Streaming jobs that correlate incoming posts with historical posts.

Session windows and stream-stream joins need a watermark to evict state, and a watermark drops late
posts. These jobs store history in tables partitioned by week, and each batch reads only the weeks it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from tagtide.functions.times import DAY_SECONDS
from tagtide.operators.posts import timed_posts
from tagtide.operators.trends import SESSION_GAP_SECONDS, activity_spans, merge_sessions
from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming.job import StreamJob

_WEEK_SECONDS = 7 * DAY_SECONDS
_MATCH = ("id", "quoted_status_id", "lag_seconds")


def hashtag_waves(
    posts: DataFrame,
    folder: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    min_count: int = 3,
) -> StreamJob:
    """Maintain hashtag sessions (hashtag, first_time, last_time, count), split at gaps longer than `gap_seconds`.

    Sessions with fewer than `min_count` occurrences are excluded from the result but stored, as they may still grow.
    """
    schema = activity_spans(posts).schema
    partition_expr = _week_index_sql("unix_seconds(last_time)")
    sessions_table = VersionedTable.open_or_create(
        posts.sparkSession, f"{folder}/waves", schema, partition_expr
    )

    def process_batch(arrived: DataFrame, batch: int) -> None:
        if not sessions_table.has_batch(batch):
            _upsert_sessions(
                sessions_table, activity_spans(arrived, gap_seconds), gap_seconds, batch
            )

    post_hashtags = posts.select("created_at", "hashtags")
    return StreamJob(
        post_hashtags,
        folder,
        lambda: sessions_table.read().where(col("count") >= min_count),
        process_batch,
    )


def _upsert_sessions(
    table: VersionedTable, spans: DataFrame, gap_seconds: int, batch: int
) -> None:
    """Merge new spans with nearby stored sessions of the same hashtag, rewriting only the partitions that change."""
    first_seconds = unix_seconds("first_time")
    last_seconds = unix_seconds("last_time")
    bounds = {
        "start": F.min(first_seconds) - gap_seconds,
        "end": F.max(last_seconds) + gap_seconds,
    }
    new_spans = checkpoint(spans, **bounds)
    if not new_spans.rows:
        return
    weeks = {
        name
        for name in table.partitions
        if int(name) >= new_spans.metrics["start"] // _WEEK_SECONDS
    }
    stored = table.read(weeks).where(
        col("first_time") <= timestamp_seconds(lit(new_spans.metrics["end"]))
    )
    bounds_by_tag = new_spans.bounding(
        new_spans.frame.groupBy("hashtag").agg(
            *(bound.alias(name) for name, bound in bounds.items())
        )
    )
    candidates = lookup_join(stored, bounds_by_tag, "hashtag").where(
        (last_seconds >= col("start")) & (first_seconds <= col("end"))
    )
    candidates = checkpoint(candidates.select(spans.columns))
    merged = checkpoint(
        merge_sessions(candidates.frame.unionByName(new_spans.frame), gap_seconds)
    )

    outdated = lookup_join(candidates.frame, merged, spans.columns, "left_anti")
    outdated = checkpoint(outdated, weeks=collect_set(table.partition))
    affected_weeks = set(outdated.metrics["weeks"])
    unchanged = lookup_join(
        table.read(affected_weeks), outdated, spans.columns, "left_anti"
    )
    table.replace(
        unchanged.unionByName(
            lookup_join(merged.frame, candidates, spans.columns, "left_anti")
        ),
        affected_weeks,
        batch,
    )


def quote_matches(
    posts: DataFrame, folder: str, max_lag_seconds: int = DAY_SECONDS
) -> StreamJob:
    """Append distinct (id, quoted_status_id, lag_seconds) rows for quotes within `max_lag_seconds` of the quoted post.

    The two posts may arrive in either order. `max_lag_seconds` can be at most one week.
    """
    if not 0 <= max_lag_seconds <= _WEEK_SECONDS:
        raise ValueError("The largest lag must lie between 0 seconds and a week")
    spark = posts.sparkSession
    post_events = timed_posts(posts.where(col("id").isNotNull())).select(
        "id", "quoted_status_id", unix_seconds("post_time").alias("seconds")
    )
    history_table = VersionedTable.open_or_create(
        spark, f"{folder}/seen", post_events.schema, _week_index_sql("seconds")
    )
    matches_table = VersionedTable.open_or_create(
        spark, f"{folder}/matches", post_events.toDF(*_MATCH).schema
    )
    week_exprs = (
        expr(_week_index_sql(f"seconds + {lag:d}")).cast("string")
        for lag in (-max_lag_seconds, 0, max_lag_seconds)
    )
    candidate_weeks = concat(*map(collect_set, week_exprs))

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        if history_table.has_batch(batch):
            return
        incoming = checkpoint(batch_df.distinct(), weeks=candidate_weeks)
        if not matches_table.has_batch(batch):
            matches = _find_new_matches(
                incoming,
                history_table.read(set(incoming.metrics["weeks"])),
                max_lag_seconds,
            )
            matches_table.append(_unpublished(matches, matches_table.read()), batch)
        history_table.append(incoming.frame, batch)

    return StreamJob(post_events, folder, matches_table.read, process_batch)


def _week_index_sql(seconds: str) -> str:
    """Return a SQL expression for the index of the seven-day period containing a Unix timestamp."""
    return f"floor(({seconds}) / {_WEEK_SECONDS})"


def _find_new_matches(
    arrived: Measured, history: DataFrame, max_lag_seconds: int
) -> DataFrame:
    """Join new quotes to all posts and historical quotes to new posts. History is never joined to itself."""
    quoted_ids = arrived.bounding(
        arrived.frame.select(col("quoted_status_id").alias("id")).dropna().distinct()
    )
    new_ids = arrived.bounding(
        arrived.frame.select(col("id").alias("quoted_status_id")).distinct()
    )
    targets = checkpoint(
        arrived.frame.unionByName(lookup_join(history, quoted_ids, "id", "left_semi"))
    )
    historical_quotes = lookup_join(
        history.dropna(), new_ids, "quoted_status_id", "left_semi"
    )
    new_quote_matches = _join_within_lag(
        arrived.frame.dropna(), targets, max_lag_seconds
    )
    return new_quote_matches.union(
        _join_within_lag(historical_quotes, arrived, max_lag_seconds)
    ).distinct()


def _join_within_lag(
    quotes: DataFrame, targets: Measured, max_lag_seconds: int
) -> DataFrame:
    """Range join on time buckets sized to the maximum lag. Each quote joins only its own and the previous bucket."""
    bucket = floor(col("seconds") / (max_lag_seconds + 1))
    bucketed = targets.bounding(
        targets.frame.select("id", bucket, "seconds").toDF(
            "quoted_status_id", "slot", "posted"
        )
    )
    return (
        lookup_join(
            quotes.withColumn("slot", explode(array(bucket, bucket - 1))),
            bucketed,
            ["quoted_status_id", "slot"],
        )
        .withColumn("lag_seconds", col("seconds") - col("posted"))
        .where(col("lag_seconds").between(0, max_lag_seconds))
        .select(*_MATCH)
    )


def _unpublished(found: DataFrame, published: DataFrame) -> DataFrame:
    """Drop duplicate matches caused by redelivered posts. IDs increase over time, so most old files are skipped."""
    candidates = checkpoint(found, lowest_id=F.min("id"))
    recent = published.where(col("id") >= lit(candidates.metrics["lowest_id"]))
    return lookup_join(
        candidates.frame,
        candidates.bounding(lookup_join(recent, candidates, _MATCH, "left_semi")),
        _MATCH,
        "left_anti",
    )
