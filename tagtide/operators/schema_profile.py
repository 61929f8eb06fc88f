"""The fields and types that raw JSON lines really hold."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, from_json, inline, struct

from tagtide.functions.json_lines import normalize_json_values
from tagtide.plans.rows import pickle_module_by_value

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

pickle_module_by_value(__name__)


def raw_schema_profile(lines: DataFrame) -> DataFrame:
    """For every `path` and `kind` of value at any depth: the lines that have one, and the first file that does.

    Takes (line_id, file_name, received_at, line). A path is the member names joined by '.', with '[]' for
    the elements of an array. Lines that are not one complete JSON object are skipped.

    Lines are counted by skeleton in the JVM, so only the distinct skeletons are walked in Python.
    """
    skeletons = lines.groupBy(normalize_json_values("line").alias("skeleton")).agg(
        count("*").alias("lines"),
        F.min(struct("received_at", "line_id", "file_name")).alias("arrival"),
    )
    shape = arrow_udf(_infer_line_schemas, "STRING")("skeleton")
    shapes = (
        skeletons.withColumn("shape", shape)
        .groupBy("shape")
        .agg(F.sum("lines").alias("lines"), F.min("arrival").alias("arrival"))
    )
    fields = inline(from_json("shape", "ARRAY<STRUCT<path: STRING, kind: STRING>>"))
    return (
        shapes.select("lines", "arrival", fields)
        .groupBy("path", "kind")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("arrival")["file_name"].alias("first_file"),
        )
    )


def _infer_line_schemas(lines: pa.Array) -> pa.Array:
    """The distinct paths and kinds of each line as JSON text. No built-in walks a document of unknown depth."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    described, shapes = {}, []
    for line in lines.to_pylist():
        try:
            fields = _collect_field_types(decoder.decode(line or ""))
        except (ValueError, RecursionError):
            fields = frozenset()
        if fields not in described:
            described[fields] = json.dumps(
                [{"path": path, "kind": kind} for path, kind in sorted(fields)]
            )
        shapes.append(described[fields])
    return pa.array(shapes, pa.string())


def _collect_field_types(document: object) -> frozenset[tuple[str, str]]:
    waiting = list(document.items()) if isinstance(document, dict) else []
    found = []
    while waiting:
        path, value = waiting.pop()
        kind = _JSON_TYPES[type(value)]
        found.append((path, kind))
        if kind == "object":
            waiting += [(f"{path}.{name}", member) for name, member in value.items()]
        elif kind == "array":
            waiting += [(f"{path}[]", element) for element in value]
    return frozenset(found)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
