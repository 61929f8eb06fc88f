"""Streaming jobs over a landing folder that continuously receives raw JSON Lines files from a collector."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.posts import flatten_lines
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import stream_lines
from tagtide.streaming import activity, counts, rankings
from tagtide.streaming.job import StreamJob

# Available streaming queries over flat posts, keyed by result name.
STREAM_QUERIES = {
    "flat-posts": StreamJob.appending,
    "top-hashtags": rankings.top_hashtags,
    "weekly-topics": rankings.weekly_top_topics,
    "country-counts": counts.country_daily_counts,
    "hashtag-waves": activity.hashtag_waves,
    "quote-matches": activity.quote_matches,
}


def follow_raw_files(
    spark: SparkSession,
    result: str,
    input_path: str,
    folder: str,
    every: int | None = None,
) -> DataFrame:
    """Update `result` from new raw files, either once or at a trigger interval of `every` seconds until stopped."""
    if result not in STREAM_QUERIES:
        raise ValueError(
            f"There is no result {result!r}; choose one of {', '.join(STREAM_QUERIES)}"
        )
    check_paths(spark, input_path, folder, replaced=False)
    job = STREAM_QUERIES[result](
        flatten_lines(stream_lines(spark, input_path)), f"{folder.rstrip('/')}/{result}"
    )
    if every is None:
        job.catch_up()
    else:
        job.start(processingTime=f"{every:d} seconds").awaitTermination()
    return job.result()
