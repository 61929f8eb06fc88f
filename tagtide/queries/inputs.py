"""Input tables and reporting dates shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas
from tagtide.plans.checkpoints import scratch_folder
from tagtide.sources.posts import write_json, write_lines

TABLES = {
    "posts": schemas.POST,
    "topic_posts": schemas.TOPIC_POST,
    "raw_posts": schemas.AUTHORED_POST,
    "post_lines": schemas.POST_LINE,
    "post_updates": schemas.POST_UPDATE,
    "report_requests": schemas.REPORT_REQUEST,
}

RANGE_START = "12/28/2023"
RANGE_END = "01/31/2024"
WEEK_START = "01/08/2024"
FIRST_TEST_DAY = "01/29/2024"
REPORT_ZONE = "America/St_Johns"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def export_json_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export flattened posts as JSON Lines, the standard jobs' input format, and return the path."""
    path = f"{scratch_folder(spark, 'export')}/{name}.json"
    write_json(table(spark, data_dir, name), path)
    return path


def export_raw_files(spark: SparkSession, data_dir: str) -> str:
    """Export the collector's raw lines as JSON Lines files and return the path."""
    path = scratch_folder(spark, "raw")
    write_lines(table(spark, data_dir, "post_lines"), path)
    return path
