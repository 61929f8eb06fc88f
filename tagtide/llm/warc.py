"""Read WARC archives and write pages to them with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagtide.llm.tasks import prepare_tasks
from tagtide.llm.warc_source import COLUMNS, WarcDataSource, column_type
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.sources.filesystem import Files

# WARC header that stores the page ID.
PAGE_ID_HEADER = "WARC-Page-ID"
# WARC 1.1 profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources."""
    prepare_tasks(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Writers resolve the format from the current thread's active session.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    skip_damaged: bool = False,
) -> DataFrame:
    """Read records matching `where` from a WARC file or directory. A directory without archives yields no rows.

    In addition to the defaults, `columns` accepts `body` (the dechunked, decompressed payload), `text` (the body
    decoded with its charset) and any WARC header name, such as `WARC-Truncated`. `body` and `text` are null if the
    payload cannot be decoded.

    Predicates on header columns are evaluated before decoding, and payloads are decoded only if a selected column
    requires it. A corrupt file fails the job unless `skip_damaged` is set, in which case the records preceding the
    corruption are returned.

    Spark 4.1 applies the most recently pushed filters to every scan of a loaded Python data source. To make the
    returned DataFrame safe to reuse, pushdown is blocked for any filters added later.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").schema(
        ", ".join(f"`{name}` {column_type(name)}" for name in columns)
    )
    records = reader.load(
        Files(spark).qualified(path),
        partition_bytes=partition_bytes,
        skip_damaged=skip_damaged,
    )
    return records.where(where).select(inline(array(struct("*"))))


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    time: datetime | None = None,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to the archive directory at `path`.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest ID is written as a response record, and the rest
    as revisit records that reference it and have no payload. Null IDs sort lowest, and the header for a null ID or
    URL is omitted. Rows that match on all three columns are all written and share a record ID. Other columns are
    ignored.
    """
    register(pages.sparkSession)
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    captures = (
        pages.select(
            "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
        )
        .withColumns(
            {
                "size": length("payload"),
                "digest": sha1("payload"),
                "check": xxhash64("payload"),
            }
        )
        .withColumn("record_id", record_id)
    )
    # The second hash guards against crafted SHA-1 collisions.
    dedup_keys = ["size", "digest", "check"]
    duplicates = (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy(dedup_keys)
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    date = lit(
        (time or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    extra_headers = {
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, make_valid_utf8("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = lookup_join(captures, checkpoint(duplicates), dedup_keys, "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        date.alias("date"),
        make_valid_utf8("url").alias("target_uri"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values())).alias(
            "headers"
        ),
        concat(lit(http_head), "size").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(
        Files(pages.sparkSession).qualified(path)
    )
