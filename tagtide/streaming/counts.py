"""Streaming jobs that maintain counts incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from tagtide.functions.times import hour_of
from tagtide.operators.countries import daily_country_counts
from tagtide.operators.hashtags import count_hashtags
from tagtide.operators.posts import (
    flatten_lines,
    located_posts,
    parse_lines,
    timed_posts,
)
from tagtide.operators.updates import UPDATE_COLUMNS, latest_updates
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.rows import coalesce_to_cores
from tagtide.sources.filesystem import overwrite_writer
from tagtide.sources.post_store import PENDING_BATCHES, PostStore
from tagtide.sources.versioned import VersionedTable
from tagtide.streaming.job import StreamJob

ALLOWED_DELAY_SECONDS = 600


def add_counts(
    table: VersionedTable,
    deltas: DataFrame,
    count_columns: Sequence[str],
    batch_id: int,
) -> None:
    """Idempotently add a batch's counts to a table, rewriting only affected partitions and dropping all-zero rows."""
    if table.has_batch(batch_id):
        return
    affected_partitions = None
    if table.partition is not None:
        staged = checkpoint(deltas, partitions=collect_set(table.partition))
        deltas, affected_partitions = staged.frame, set(staged.metrics["partitions"])
    keys = [name for name in deltas.columns if name not in count_columns]
    totals = (
        table.read(affected_partitions)
        .unionByName(deltas)
        .groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    table.replace(
        totals.where(" OR ".join(f"{name} != 0" for name in count_columns)),
        affected_partitions,
        batch_id,
    )


def country_daily_counts(posts: DataFrame, folder: str) -> StreamJob:
    """Keep (post_day, country_code, count) current. A late post corrects the day on which it was written."""
    totals = daily_country_counts(posts)
    table = VersionedTable.open_or_create(
        posts.sparkSession, f"{folder}/counts", totals.schema
    )

    def upsert(updated_counts: DataFrame, batch_id: int) -> None:
        grouped = updated_counts.unionByName(table.read()).groupBy(
            "post_day", "country_code"
        )
        table.replace(
            coalesce_to_cores(grouped.agg(F.max("count").alias("count"))),
            batch=batch_id,
        )

    return StreamJob(totals, folder, table.read, upsert, "update")


def daily_hashtag_counts(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain (post_day, country_code, hashtag, count) from raw lines, rewriting only affected day partitions."""

    def count_by_day(posts: DataFrame) -> DataFrame:
        return count_hashtags(posts, "post_day", "country_code")

    posts = located_posts(flatten_lines(lines)).select(
        "post_day", "country_code", "hashtags"
    )
    table = VersionedTable.open_or_create(
        lines.sparkSession, f"{folder}/counts", count_by_day(posts).schema, "post_day"
    )
    return StreamJob(
        posts,
        folder,
        table.read,
        lambda batch_df, batch_id: add_counts(
            table, count_by_day(batch_df), ["count"], batch_id
        ),
    )


def hourly_late_counts(
    lines: DataFrame, folder: str, allowed_delay: int = ALLOWED_DELAY_SECONDS
) -> StreamJob:
    """Maintain (hour_start, on_time, late) from rows with a raw `line` and its `received_at`.

    A line is late if it was received more than `allowed_delay` seconds after its post was created. Late rows
    are also written unchanged as Parquet under `folder`/late_lines.
    """
    is_late = (
        unix_micros("received_at") - unix_micros("post_time")
        > allowed_delay * 1_000_000
    )
    arrivals = timed_posts(parse_lines(lines)).select(
        hour_of("post_time").alias("hour_start"),
        when(is_late, struct(*lines.columns)).alias("late_row"),
    )

    def count_by_hour(df: DataFrame) -> DataFrame:
        late_count = count("late_row")
        return df.groupBy("hour_start").agg(
            (count("*") - late_count).alias("on_time"), late_count.alias("late")
        )

    table = VersionedTable.open_or_create(
        lines.sparkSession, f"{folder}/counts", count_by_hour(arrivals).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df).frame
        late_rows = batch_df.where(col("late_row").isNotNull()).select("late_row.*")
        overwrite_writer(late_rows, f"{folder}/late_lines/batch={batch_id}").save(
            format="parquet"
        )
        add_counts(table, count_by_hour(batch_df), ["on_time", "late"], batch_id)

    return StreamJob(arrivals, folder, table.read, process_batch)


def corrected_hashtag_counts(
    updates: DataFrame, folder: str, store: PostStore
) -> StreamJob:
    """Merge a stream of updates into a store and maintain (hashtag, count) for its posts.

    Each batch retracts the old hashtags of the updated posts and adds the new ones, reading only the affected ID
    ranges. Changes are appended as signed deltas, which are summed on read and compacted periodically.
    """
    initial_counts = count_hashtags(store.read())
    table = VersionedTable.open_or_create(
        updates.sparkSession, f"{folder}/counts", initial_counts.schema
    )
    if table.is_new:
        table.replace(initial_counts)

    def read_counts() -> DataFrame:
        return (
            table.read()
            .groupBy("hashtag")
            .agg(F.sum("count").alias("count"))
            .where(col("count") != 0)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the deltas first: they must be computed against the store before this batch is merged.
        if not table.has_batch(batch_id):
            table.append(_compute_count_deltas(store, batch_df), batch_id)
        store.merge(batch_df)
        if table.appends.total() > PENDING_BATCHES:
            table.replace(read_counts())

    return StreamJob(updates, folder, read_counts, process_batch)


def _compute_count_deltas(store: PostStore, updates: DataFrame) -> DataFrame:
    columns = [*UPDATE_COLUMNS, "id", "hashtags"]
    incoming = checkpoint(latest_updates(updates.select(columns)))
    existing = checkpoint(store.rows_of(incoming.select("id"), columns)).frame
    before = existing.where("is_deleted IS NOT TRUE")
    after = latest_updates(existing.unionByName(incoming.frame)).where(
        ~col("is_deleted")
    )
    tag = explode("hashtags").alias("hashtag")
    deltas = after.select(tag, lit(1).alias("count")).union(before.select(tag, lit(-1)))
    return (
        deltas.groupBy("hashtag")
        .agg(F.sum("count").alias("count"))
        .where(col("count") != 0)
    )
