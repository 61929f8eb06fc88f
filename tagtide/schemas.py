"""Explicit schemas. Skipping inference avoids a second scan and keeps types stable for sparse files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _flat_post_schema(subject_field: StructField) -> StructType:
    return StructType(
        [
            StructField("id", LongType()),
            StructField("text", StringType()),
            StructField("created_at", StringType()),
            StructField("country_code", StringType()),
            subject_field,
            StructField("user_description", StringType()),
            StructField("retweet_count", LongType()),
            StructField("reply_count", LongType()),
            StructField("quoted_status_id", LongType()),
        ]
    )


POST = _flat_post_schema(StructField("hashtags", ArrayType(StringType())))
TOPIC_POST = _flat_post_schema(StructField("topic", StringType()))
POST_UPDATE = StructType(
    [
        StructField("update_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("is_deleted", BooleanType()),
        *POST,
    ]
)

POST_COLUMNS = POST.fieldNames()
TOPIC_POST_COLUMNS = TOPIC_POST.fieldNames()

# The subset of fields read from a collector's nested post.
_NESTED_POST = """
    id BIGINT, text STRING, created_at STRING,
    place STRUCT<country_code: STRING>,
    entities STRUCT<hashtags: ARRAY<{hashtag}>>,
    user STRUCT<{author}description: STRING>,
    retweet_count BIGINT, reply_count BIGINT, quoted_status_id BIGINT
"""
NESTED_POST = _NESTED_POST.format(hashtag="STRUCT<text: STRING>", author="")
AUTHORED_POST = _NESTED_POST.format(
    hashtag="STRUCT<text: STRING>", author="screen_name: STRING, "
)
# Keep hashtag entries as JSON strings so that one malformed entry does not null out the whole array.
# VARIANT is not an option: Spark decodes its strings using the JVM's default charset.
LOOSE_POST = _NESTED_POST.format(hashtag="STRING", author="")

POST_LINE = "line_id BIGINT, file_name STRING, received_at TIMESTAMP, line STRING"
REPORT_REQUEST = "request_id BIGINT, start_date STRING, end_date STRING"

HASHTAG_RANKING = "rank INT, hashtag STRING, count BIGINT"
PREDICTION = "id BIGINT, text STRING, topic STRING, user_description STRING, label INT, prediction INT"
COUNTRY_REPORT = "country_code STRING, count BIGINT"
WEEKLY_REPORT = "country STRING, topic STRING, tweet_count BIGINT"

# Column headers for the published weekly report.
WEEKLY_REPORT_HEADER = ("Country", "Topic-of-the-Week", "# of tweets")
