"""Data quality checks for invalid lines, posts excluded from reports, and duplicate ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from tagtide.functions.json_lines import is_blank
from tagtide.functions.tags import has_tags
from tagtide.functions.times import parse_post_time
from tagtide.operators.posts import parse_lines
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join

ACCEPTED = "accepted"
LINE_STATUSES = (ACCEPTED, "blank", "malformed", "no_id", "bad_time")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON `line`, adding the nine post columns and a `status`. A valid post needs an id and a timestamp."""
    status = (
        when(is_blank(), "blank")
        .when(~col("is_object"), "malformed")
        .when(col("id").isNull(), "no_id")
        .when(parse_post_time().isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    return parse_lines(lines).withColumn("status", status).drop("is_object")


def report_exclusions(posts: DataFrame) -> DataFrame:
    """Count each country's rows by the first matching report exclusion `reason`, or "usable" if none applies."""
    reason = (
        when(col("country_code").isNull(), "no_country")
        .when(col("created_at").isNull(), "no_time")
        .when(parse_post_time().isNull(), "bad_time")
        .when(has_tags(), "usable")
        .otherwise("no_tags")
    )
    counts = posts.groupBy("country_code", reason.alias("reason")).agg(
        count("*").alias("row_count")
    )
    country_total = F.sum("row_count").over(Window.partitionBy("country_code"))
    return counts.withColumn("share", col("row_count") / country_total)


def audit_duplicate_ids(posts: DataFrame) -> DataFrame:
    """Report duplicate ids with their number of distinct versions and the columns that differ.

    Ids are counted first so that full rows are compared only for duplicates.
    """
    posts_with_id = posts.where(col("id").isNotNull())
    duplicate_ids = checkpoint(
        posts_with_id.groupBy("id").count().where(col("count") > 1).select("id")
    )
    versions = (
        lookup_join(posts_with_id, duplicate_ids, "id", "left_semi")
        .groupBy(posts.columns)
        .count()
    )
    # Wrap values in a struct so min and max do not skip nulls.
    differing_cols = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in posts.columns
        if name != "id"
    ]
    return versions.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )
