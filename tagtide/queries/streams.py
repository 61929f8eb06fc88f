"""Streaming queries. Each replays a table in micro-batches, restarting the job mid-stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tagtide.classifier.model import WordModel
from tagtide.jobs import ingest
from tagtide.operators.topics import topic_list
from tagtide.plans.checkpoints import checkpoint, scratch_folder
from tagtide.plans.joins import lookup_join
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import table
from tagtide.queries.storage import FLATTEN_NESTED_POSTS_SQL
from tagtide.sources.post_store import PostStore
from tagtide.streaming import activity, counts, posts, rankings
from tagtide.streaming.job import StreamJob
from tagtide.streaming.replay import BATCHES, Replay, with_batch


def _batch_in_stored_order(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Assign batch numbers to a table stored in arrival order, optionally projecting it to `columns`."""
    batched_df = with_batch(table(spark, data_dir, name), col("_metadata.row_index"))
    return batched_df.select(*columns, "batch") if columns else batched_df


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_batch(table(spark, data_dir, "post_lines"), unix_micros("received_at"))


def _run_replay(
    df: DataFrame,
    job: Callable[..., StreamJob],
    *job_args: object,
    as_lines: bool = False,
) -> DataFrame:
    scratch_dir = scratch_folder(df.sparkSession, "stream")
    return Replay(df, scratch_dir, as_lines).run(
        lambda stream: job(stream, f"{scratch_dir}/job", *job_args)
    )


def incremental_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags per day and country over three incremental runs, each reading only new raw files."""
    lines = table(spark, data_dir, "post_lines")
    file_arrivals = checkpoint(
        lines.groupBy("file_name").agg(
            F.min(unix_micros("received_at")).alias("arrival")
        )
    )
    file_batches = file_arrivals.bounding(
        with_batch(file_arrivals.frame, col("arrival")).drop("arrival")
    )

    scratch_dir = scratch_folder(spark, "incremental")
    replay = Replay(
        lookup_join(lines, file_batches, "file_name"), scratch_dir, as_lines=True
    )
    for _ in range(BATCHES):
        if replay.remaining:
            replay.deliver()
        counts_df = ingest.count_new_files(spark, replay.inbox, f"{scratch_dir}/job")
    return counts_df


INCREMENTAL_HASHTAG_COUNTS_SQL = f"""
    WITH {sql.PARSED_LINES}, {sql.located_ctes("flat")}
    SELECT post_day, country_code, hashtag, count(*) AS count FROM located_uses GROUP BY ALL"""


def stream_flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and flatten posts from a stream of raw files."""
    return _run_replay(_lines(spark, data_dir), posts.flatten_posts, as_lines=True)


STREAM_FLATTEN_POSTS_SQL = f"WITH {sql.PARSED_LINES} SELECT * FROM flat"


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the top 20 hashtags."""
    return _run_replay(
        _batch_in_stored_order(spark, data_dir, "posts", "hashtags"),
        rankings.top_hashtags,
    )


STREAM_TOP_HASHTAGS_SQL = (
    f"WITH {sql.ranked_tags_cte()} SELECT * FROM ranked WHERE rank <= 20"
)


def stream_country_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count posts per day and country."""
    batched_df = _batch_in_stored_order(
        spark, data_dir, "posts", "created_at", "country_code"
    )
    return _run_replay(batched_df, counts.country_daily_counts)


STREAM_COUNTRY_DAILY_COUNTS_SQL = f"""
    WITH {sql.located_ctes()} SELECT post_day, country_code, count(*) AS count FROM located GROUP BY ALL"""


def stream_weekly_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the top five hashtags per week and country."""
    batched_df = _batch_in_stored_order(
        spark, data_dir, "posts", "created_at", "country_code", "hashtags"
    )
    return _run_replay(batched_df, rankings.weekly_top_topics)


STREAM_WEEKLY_TOP_TOPICS_SQL = f"WITH {sql.weekly_top_cte()} SELECT * FROM weekly_top"


def stream_assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to incoming nested posts using the top 20 hashtags of the stored posts."""
    topics = topic_list(table(spark, data_dir, "posts"))
    return _run_replay(
        _batch_in_stored_order(spark, data_dir, "raw_posts"),
        posts.assign_topics,
        topics,
    )


STREAM_ASSIGN_TOPICS_SQL = f"""
    WITH flat AS ({FLATTEN_NESTED_POSTS_SQL}), {sql.assigned_topics_ctes("flat", history="posts")} SELECT * FROM assigned"""


def stream_classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each incoming nested post."""
    model = WordModel.train(table(spark, data_dir, "topic_posts"), hold_out=False)
    return _run_replay(
        _batch_in_stored_order(spark, data_dir, "raw_posts"), posts.classify, model
    )


STREAM_CLASSIFY_POSTS_SQL = f"""
    WITH {sql.labeled_ctes()},
    arrivals AS (
        SELECT 0 AS model, row_number() OVER () AS id, 0 AS label, id AS post_id, {sql.WORDS} AS words
        FROM ({FLATTEN_NESTED_POSTS_SQL})),
    {sql.classifier_ctes("SELECT 0 AS model, * FROM labeled", "FROM arrivals")}
    SELECT post_id AS id, topic AS predicted_topic, confidence
    FROM outcomes LEFT JOIN topic_numbers ON topic_numbers.label = predicted_label"""


def stream_train_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the classifier's vocabulary from a stream of topic posts."""
    batched_df = _batch_in_stored_order(
        spark, data_dir, "topic_posts", "topic", "text", "user_description"
    )
    return _run_replay(batched_df, rankings.topic_vocabulary)


STREAM_TRAIN_TOPIC_MODEL_SQL = f"""
    SELECT topic, word, count(*) AS word_count,
        (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, word))::INT AS rank
    FROM (SELECT topic, unnest({sql.WORDS}) AS word FROM topic_posts WHERE topic IS NOT NULL)
    GROUP BY topic, word QUALIFY rank <= 200"""


def stream_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed, keeping the collector's first delivery of each post."""
    return _run_replay(_lines(spark, data_dir), posts.first_deliveries)


STREAM_FIRST_DELIVERIES_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT id, line_id, make_timestamp(epoch_us(received_at)) AS received_at, text FROM parsed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, line_id) = 1"""


def stream_hourly_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw feed's posts per hour, split into on time and more than ten minutes late."""
    return _run_replay(_lines(spark, data_dir), counts.hourly_late_counts)


STREAM_HOURLY_LATE_COUNTS_SQL = f"""
    WITH {sql.PARSED_LINES}, {sql.dated_cte("parsed")}
    SELECT date_trunc('hour', post_time) AS hour_start,
        count(*) FILTER (epoch_us(received_at) - epoch_us(post_time) <= 600000000) AS on_time,
        count(*) - on_time AS late
    FROM dated WHERE post_time IS NOT NULL GROUP BY 1"""


def stream_corrected_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hashtag counts from a stream of edits and deletions."""
    store = PostStore.create(
        table(spark, data_dir, "posts"), scratch_folder(spark, "store")
    )
    batched_df = with_batch(table(spark, data_dir, "post_updates"), col("update_id"))
    return _run_replay(batched_df, counts.corrected_hashtag_counts, store)


STREAM_CORRECTED_HASHTAG_COUNTS_SQL = f"""
    WITH {sql.UPDATED_POSTS}, {sql.ranked_tags_cte("updated")} SELECT hashtag, count FROM ranked"""


def stream_hashtag_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each hashtag's activity into waves."""
    return _run_replay(
        _batch_in_stored_order(spark, data_dir, "posts", "created_at", "hashtags"),
        activity.hashtag_waves,
    )


STREAM_HASHTAG_WAVES_SQL = f"""
    WITH {sql.dated_cte()},
    steps AS (
        SELECT *, date_diff('second', lag(post_time) OVER (PARTITION BY hashtag ORDER BY post_time), post_time) AS gap
        FROM (SELECT post_time, unnest(hashtags) AS hashtag FROM dated)
        WHERE hashtag IS NOT NULL AND post_time IS NOT NULL),
    waves AS (SELECT *, sum(if(gap > 3600, 1, 0)) OVER (PARTITION BY hashtag ORDER BY post_time) AS wave FROM steps)
    SELECT hashtag, min(post_time) AS first_time, max(post_time) AS last_time, count(*) AS count
    FROM waves GROUP BY hashtag, wave HAVING count(*) >= 3"""


def stream_quote_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quotes to their original posts when posted within a day, regardless of arrival order."""
    batched_df = _batch_in_stored_order(
        spark, data_dir, "posts", "id", "created_at", "quoted_status_id"
    )
    return _run_replay(batched_df, activity.quote_matches)


STREAM_QUOTE_MATCHES_SQL = f"""
    WITH {sql.dated_cte()}
    SELECT DISTINCT quoting.id, quoting.quoted_status_id,
        date_diff('second', quoted.post_time, quoting.post_time) AS lag_seconds
    FROM dated quoting JOIN dated quoted ON quoted.id = quoting.quoted_status_id
    WHERE quoting.id IS NOT NULL AND lag_seconds BETWEEN 0 AND 86400"""
