"""Queries for post ingestion, data quality checks and storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tagtide.functions.times import week_of
from tagtide.jobs import ingest, refresh
from tagtide.operators import posts, quality, schema_profile
from tagtide.plans.checkpoints import scratch_folder
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import WEEK_START, export_json_files, table, table_path
from tagtide.schemas import POST_COLUMNS, TOPIC_POST, TOPIC_POST_COLUMNS
from tagtide.sources.csv_files import read_csv, write_csv
from tagtide.sources.filesystem import Files
from tagtide.sources.post_store import PostStore
from tagtide.sources.raw_archive import as_json
from tagtide.streaming.replay import BATCHES, with_batch


def flatten_nested_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested posts in the Parquet archive into the nine-column post schema."""
    return posts.flatten(table(spark, data_dir, "raw_posts"))


FLATTEN_NESTED_POSTS_SQL = """
    SELECT id, text, created_at, place.country_code AS country_code,
        list_transform(entities.hashtags, lambda entry: entry.text) AS hashtags,
        "user".description AS user_description, retweet_count, reply_count, quoted_status_id
    FROM raw_posts"""


def located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, country, timestamp and UTC date of posts eligible for country reports."""
    return posts.located_posts(table(spark, data_dir, "posts")).select(
        "id", "country_code", "post_time", "post_day"
    )


LOCATED_POSTS_SQL = f"WITH {sql.located_ctes()} SELECT id, country_code, post_time, post_day FROM located"


def topic_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write topic posts to CSV and read them back. The round trip is lossless."""
    path = scratch_folder(spark, "topic-csv")
    write_csv(table(spark, data_dir, "topic_posts").select(TOPIC_POST_COLUMNS), path)
    return read_csv(spark, path, TOPIC_POST)


TOPIC_CSV_ROUNDTRIP_SQL = f"SELECT {sql.TOPIC_POST_COLUMNS} FROM topic_posts"


def raw_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in the raw lines, including the file where each first appears."""
    return schema_profile.raw_schema_profile(table(spark, data_dir, "post_lines"))


RAW_SCHEMA_PROFILE_SQL = f"""
    WITH RECURSIVE {sql.PARSED_LINES},
    nodes AS (
        SELECT line_id, entry.key AS path, entry.value AS value, entry.type AS type FROM objects, json_each(doc) entry
        UNION ALL
        SELECT line_id, nodes.path || if(nodes.type = 'ARRAY', '[]', '.' || entry.key), entry.value, entry.type
        FROM nodes, json_each(nodes.value) entry WHERE nodes.type IN ('ARRAY', 'OBJECT'))
    SELECT path,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
        count(DISTINCT line_id) AS line_count, first(file_name ORDER BY received_at, line_id) AS first_file
    FROM nodes JOIN post_lines USING (line_id) GROUP BY ALL"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid raw lines as posts, quarantine the rest and return each line's status."""
    path = table_path(data_dir, "post_lines")
    folder = scratch_folder(spark, "ingest")
    return ingest.ingest_with_quarantine(
        spark, path, f"{folder}/posts.parquet", f"{folder}/quarantine.parquet"
    ).lines


INGEST_WITH_QUARANTINE_SQL = f"""
    WITH {sql.PARSED_LINES}, {sql.dated_cte("parsed")}
    SELECT line_id, file_name,
        CASE WHEN is_blank THEN 'blank' WHEN doc IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id'
            WHEN post_time IS NULL THEN 'bad_time' ELSE 'accepted' END AS status,
        id
    FROM dated"""


def archive_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all posts by day, reload one day and return the full archive."""
    input_path = export_json_files(spark, data_dir, "posts")
    archive_path = scratch_folder(spark, "archive")
    ingest.archive_posts(spark, input_path, archive_path)
    return ingest.archive_posts(spark, input_path, archive_path, day=WEEK_START)


ARCHIVE_POSTS_BY_DAY_SQL = (
    f"WITH {sql.dated_cte()} SELECT {sql.POST_COLUMNS}, post_time, post_day FROM dated"
)


def archive_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw JSON objects into a typed archive in three incremental runs and one no-op run, then read them back."""
    folder = scratch_folder(spark, "raw-archive")
    lines = table(spark, data_dir, "post_lines")
    for batch in range(BATCHES):
        lines.where(crc32("file_name") % BATCHES == batch).write.parquet(
            f"{folder}/inbox", mode="append"
        )
        ingest.archive_raw_lines(spark, f"{folder}/inbox", f"{folder}/archive")
    archived = ingest.archive_raw_lines(spark, f"{folder}/inbox", f"{folder}/archive")
    return archived.withColumn("record", as_json("record"))


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable posts and posts excluded from reports, by country and reason."""
    return quality.report_exclusions(table(spark, data_dir, "posts"))


REPORT_EXCLUSIONS_SQL = f"""
    WITH {sql.dated_cte()}
    SELECT country_code,
        CASE WHEN country_code IS NULL THEN 'no_country' WHEN created_at IS NULL THEN 'no_time'
            WHEN post_time IS NULL THEN 'bad_time' WHEN len(hashtags) > 0 THEN 'usable' ELSE 'no_tags' END AS reason,
        count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY country_code) AS share
    FROM dated GROUP BY 1, 2"""


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate post ids and the columns that differ between their rows."""
    return quality.audit_duplicate_ids(table(spark, data_dir, "posts"))


_DIFFERING = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in POST_COLUMNS
)

REPEATED_ID_AUDIT_SQL = f"""
    SELECT id, count(*) AS row_count, count(DISTINCT row({sql.POST_COLUMNS})) AS versions,
        concat_ws(',', {_DIFFERING}) AS differing_columns
    FROM posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates into the post store in batches, replay the first batch and return the stored posts."""
    store = PostStore.create(
        table(spark, data_dir, "posts"), scratch_folder(spark, "store")
    )
    updates = with_batch(table(spark, data_dir, "post_updates"), col("update_id"))
    for batch in (*range(BATCHES), 0):
        store.merge(updates.where(col("batch") == batch))
    return store.read()


UPSERT_POSTS_SQL = f"WITH {sql.UPDATED_POSTS} SELECT * FROM updated"


def weekly_topic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh topics from each weekly partition of raw lines, replay the last week and return all topic changes."""
    folder = scratch_folder(spark, "refresh")
    lines = table(spark, data_dir, "post_lines").withColumn(
        "week", week_of("received_at")
    )
    lines.write.partitionBy("week").parquet(f"{folder}/lines")
    partition_paths = Files(spark).matches(f"{folder}/lines/week=*")
    runs = [
        (path, date.fromisoformat(path.rpartition("=")[2])) for path in partition_paths
    ]
    for path, week in runs + runs[-1:] or [(f"{folder}/lines", WEEK_START)]:
        changes = refresh.refresh_topics(spark, path, f"{folder}/state", week)
    return changes


WEEKLY_TOPIC_REFRESH_SQL = f"""
    WITH {sql.PARSED_LINES},
    arrivals AS (
        SELECT line_id, id, hashtags, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS arrival
        FROM parsed),
    known AS (FROM arrivals JOIN (SELECT DISTINCT arrival AS week_start FROM arrivals) ON arrival <= week_start),
    counts AS (
        SELECT week_start, hashtag, count(*) AS count FROM (SELECT week_start, unnest(hashtags) AS hashtag FROM known)
        GROUP BY ALL),
    leaders AS (SELECT week_start, list(hashtag ORDER BY {sql.BY_COUNT})[:20] AS topics FROM counts GROUP BY 1),
    states AS (
        SELECT week_start, line_id, id, list_filter(hashtags, lambda tag: list_contains(topics, tag))[1] AS new_topic
        FROM known JOIN leaders USING (week_start))
    SELECT week_start, line_id, id, lag(new_topic) OVER (PARTITION BY line_id ORDER BY week_start) AS old_topic,
        new_topic
    FROM states QUALIFY old_topic IS DISTINCT FROM new_topic"""
