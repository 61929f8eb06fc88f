"""Read and write posts as JSON Lines and Parquet."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tagtide.schemas import POST
from tagtide.sources.archive import is_archive, read_archive
from tagtide.sources.filesystem import overwrite_writer

FORMATS = ("json", "parquet")


def format_of(path: str) -> str:
    """Infer the format from the extension of a file or directory."""
    for file_format in FORMATS:
        if path.rstrip("/").endswith(f".{file_format}"):
            return file_format
    raise ValueError(
        f"Cannot tell the format of {path!r}: the name must end in .json or .parquet"
    )


def is_parquet(path: str) -> bool:
    """Return whether a file or directory has the .parquet extension."""
    return path.rstrip("/").endswith(".parquet")


def read_posts(spark: SparkSession, path: str, schema: StructType = POST) -> DataFrame:
    """Read flat posts from a day-partitioned archive or a .parquet path, falling back to JSON Lines."""
    if is_archive(spark, path):
        return read_archive(spark, path)
    return (
        spark.read.schema(schema)
        .format("parquet" if is_parquet(path) else "json")
        .load(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a collector's files as raw text into the `line` column."""
    return spark.read.text(path, lineSep="\n").select(col("value").alias("line"))


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream raw text like `read_lines`, discovering new files recursively and regardless of their age."""
    reader = spark.readStream.options(
        **{"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    )
    return reader.text(path, lineSep="\n").select(col("value").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Append the `line` column to `path` as text files."""
    lines.select("line").write.mode("append").text(path)


def write_json(posts: DataFrame, path: str) -> int:
    """Overwrite `path` with JSON Lines files, omitting null fields, and return the row count."""
    observation = Observation()
    observed_df = posts.observe(observation, count("*").alias("rows"))
    overwrite_writer(observed_df, path).save(format="json", ignoreNullFields=True)
    return observation.get["rows"]


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with a Parquet table and return a DataFrame that reads it back."""
    overwrite_writer(df, path).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)
