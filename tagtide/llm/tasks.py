"""Helpers for running vectorized text processing in Spark tasks on size-bounded Arrow batches."""

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.plans.checkpoints import scratch_folder
from tagtide.plans.rows import unique_column_name, with_column_computed_once
from tagtide.sources.filesystem import Files

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Bytes of text processed per slice, sized so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Arrow batch size between the JVM and Python. Both hold batches off-heap, where Spark does not account for them.
BATCH_BYTES = 7 << 19

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "tagtide-tasks.zip"
_ship_lock = threading.Lock()


def prepare_tasks(spark: SparkSession) -> None:
    """Make this package importable on executors and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to executors, unless it was already shipped or submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        files = Files(spark)
        path = files.qualified(f"{scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}")
        files.publish(path, buffer.getvalue())
        sc.addPyFile(path)


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about `size` bytes each, without splitting any text."""
    # Allocate and free a large block so the C allocator reuses memory for smaller ones instead of calling mmap.
    np.empty(1 << 24, np.uint8)
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
        if start < end
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller batches with about `size` bytes of `text` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], size)
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from an array of texts. Only the `text` column is sent to Python."""
    prepare_tasks(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(dict(func(texts[s])), arrow_schema).to_struct_array()
            for s in slice_by_bytes(texts, size)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    result_col = unique_column_name("_result", docs)
    result_df = with_column_computed_once(
        docs, result_col, compute_columns(sanitized_text())
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return its output as a DataFrame."""
    prepare_tasks(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(cols), arrow_schema) for cols in func(batches)
        ),
        output_schema,
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a PyArrow filesystem usable in tasks and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
