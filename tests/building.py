"""Builders for small test inputs. All posts, names and malformed lines in the tests are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.schemas import POST, TOPIC_POST


def format_created_at(time: str, offset: str = "+0000") -> str:
    """Convert an ISO timestamp to the `created_at` format."""
    return datetime.fromisoformat(time).strftime(f"%a %b %d %H:%M:%S {offset} %Y")


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def posts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, POST, rows)


def topic_posts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, TOPIC_POST, rows)


def posts_with_tags(
    spark: SparkSession, tag_lists: list[list[str | None] | None]
) -> DataFrame:
    return posts(
        spark,
        [{"id": post_id, "hashtags": tags} for post_id, tags in enumerate(tag_lists)],
    )


def raw_line(
    post_id: int,
    tags: tuple[str, ...] = (),
    time: str = "2024-01-08",
    country: str = "AA",
    **overrides,
) -> str:
    entities = {"hashtags": [{"text": tag} for tag in tags]}
    post = {
        "id": post_id,
        "created_at": format_created_at(time),
        "place": {"country_code": country},
        "entities": entities,
    }
    return json.dumps({**post, **overrides})


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_posts(path: Path, rows: list[dict]) -> str:
    return write_lines(path, [json.dumps(row) for row in rows])


def data_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))
