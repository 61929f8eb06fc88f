"""Archive raw JSON lines as typed, nested Parquet, with schema inference and schema evolution."""

import json
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, to_json, udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tagtide.functions.json_lines import parse_raw_post, normalize_json_values
from tagtide.plans.checkpoints import write_table
from tagtide.plans.rows import pickle_module_by_value
from tagtide.schemas import POST_LINE
from tagtide.sources.filesystem import Files

# The JSON types observed at a path. "object" maps to the shapes of its fields, and "array" to its element shape.
Shape = dict[str, dict]

_SCALARS = {"integer": LongType(), "number": DoubleType(), "boolean": BooleanType()}
# Parquet does not support empty structs, so any object ever observed empty gets this always-null field.
_PLACEHOLDER_FIELD = "_empty"

pickle_module_by_value(__name__)


class RawArchive:
    """An append-only archive. Each run writes a Parquet table, then a manifest of its inputs and the merged shape.

    Mixed-type fields are stored as strings, with non-string values as JSON text. Earlier runs are never
    rewritten: they are read as is after additive schema changes, and converted on read after type changes.
    Field names are case-sensitive, so the archive uses a case-sensitive clone of the session.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = _case_sensitive_session(spark)
        self._path = path
        self._files = Files(spark)
        self._runs = [
            json.loads(self._files.read_text(manifest_path))
            for manifest_path in self._files.matches(f"{path}/runs/*.json")
        ]

    @property
    def schema(self) -> StructType:
        """The current schema of an archived record."""
        return _to_spark_type(self._shape)

    @property
    def _shape(self) -> Shape:
        return (
            self._runs[-1]["shape"]
            if self._runs
            else {"object": {_PLACEHOLDER_FIELD: {}}}
        )

    def add_new_files(self, input_path: str) -> int:
        """Archive the JSON objects from unprocessed Parquet files of (line_id, file_name, line).

        Returns the number of new files.
        """
        reader = self._spark.read.schema(POST_LINE)
        archived_files = {file for manifest in self._runs for file in manifest["files"]}
        new_files = sorted(
            set(map(unquote, reader.parquet(input_path).inputFiles())) - archived_files
        )
        if not new_files:
            return 0
        lines = write_table(
            reader.parquet(*new_files)
            .drop("received_at")
            .where(parse_raw_post().isNotNull())
        ).frame
        shape = json.loads(json.dumps(self._shape))
        leaf_paths = udf(_parse_leaf_paths, "ARRAY<ARRAY<STRING>>", useArrow=True)(
            "skeleton"
        )
        normalized_df = lines.select(
            normalize_json_values("line").alias("skeleton")
        ).distinct()
        for (leaf_path,) in sorted(
            normalized_df.select(explode(leaf_paths)).distinct().collect()
        ):
            reduce(lambda node, key: node.setdefault(key, {}), leaf_path, shape)

        # If a mixed-type field's parent is later widened to string, only the raw line shows which values were strings.
        keep_raw_lines = any(map(_has_mixed_nested_types, shape["object"].values()))
        manifest = {
            "files": new_files,
            "shape": shape,
            "folder": uuid.uuid4().hex,
            "keeps_lines": keep_raw_lines,
        }
        records = lines.withColumn("record", from_json("line", _to_spark_type(shape)))
        (records if keep_raw_lines else records.drop("line")).write.parquet(
            f"{self._path}/data/{manifest['folder']}"
        )
        self._files.publish_text(
            f"{self._path}/runs/{len(self._runs):09d}.json", json.dumps(manifest)
        )
        self._runs.append(manifest)
        return len(new_files)

    def read(self) -> DataFrame:
        """Read (line_id, file_name, record) from all runs using the current schema."""
        empty_df = (
            self._spark.createDataFrame([], _archive_schema(self.schema))
            .limit(0)
            .drop("line")
        )
        return reduce(DataFrame.union, map(self._read_run, self._runs), empty_df)

    def _read_run(self, manifest: dict) -> DataFrame:
        run_dir = f"{self._path}/data/{manifest['folder']}"
        stored_schema = _to_spark_type(manifest["shape"])
        if _is_subschema(stored_schema, self.schema):
            return (
                self._spark.read.schema(_archive_schema(self.schema))
                .parquet(run_dir)
                .drop("line")
            )
        json_col = col("line") if manifest["keeps_lines"] else as_json("record")
        df = self._spark.read.schema(_archive_schema(stored_schema)).parquet(run_dir)
        return df.withColumn("record", from_json(json_col, self.schema)).drop("line")


def as_json(record_col: str) -> Column:
    """Serialize a record column to JSON, omitting null fields."""
    return to_json(record_col, {"ignoreNullFields": "true"})


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.caseSensitive", "true")
    return cloned_session


def _archive_schema(record_type: DataType) -> StructType:
    return (
        StructType()
        .add("line_id", "long")
        .add("file_name", "string")
        .add("line", "string")
        .add("record", record_type)
    )


def _to_spark_type(shape: Shape) -> DataType:
    match sorted(_widened_types(shape)):
        case ["object"]:
            return StructType(
                [
                    StructField(name, _to_spark_type(child))
                    for name, child in sorted(shape["object"].items())
                ]
            )
        case ["array"]:
            return ArrayType(_to_spark_type(shape["array"]))
        case [json_type] if json_type in _SCALARS:
            return _SCALARS[json_type]
    return StringType()


def _widened_types(shape: Shape) -> set[str]:
    return set(shape) - {"integer"} if "number" in shape else set(shape)


def _has_mixed_nested_types(shape: Shape) -> bool:
    children = [*shape.get("object", {}).values(), *filter(None, [shape.get("array")])]
    return len(_widened_types(shape)) == 1 and any(
        len(_widened_types(child)) > 1 or _has_mixed_nested_types(child)
        for child in children
    )


def _is_subschema(old_type: DataType, new_type: DataType) -> bool:
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        return all(
            _is_subschema(field.dataType, new_type[field.name].dataType)
            for field in old_type
        )
    if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
        return _is_subschema(old_type.elementType, new_type.elementType)
    return old_type == new_type


def _parse_leaf_paths(text: str) -> list[list[str]]:
    """Return the distinct root-to-leaf paths in a JSON document's shape."""
    return list(map(list, set(_iter_leaf_paths(json.loads(text)))))


def _iter_leaf_paths(value: object) -> Iterator[tuple[str, ...]]:
    if isinstance(value, dict):
        fields = value or {_PLACEHOLDER_FIELD: None}
        yield from (
            ("object", name, *subpath)
            for name, child in fields.items()
            for subpath in _iter_leaf_paths(child)
        )
    elif isinstance(value, list):
        yield from (
            ("array", *subpath)
            for element in value or [None]
            for subpath in _iter_leaf_paths(element)
        )
    elif type(value) is int and -(2**63) <= value < 2**63:
        yield ("integer",)
    else:
        yield {str: ("string",), bool: ("boolean",), type(None): ()}.get(
            type(value), ("number",)
        )
