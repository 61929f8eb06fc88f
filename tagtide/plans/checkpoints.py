"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss.

Each result is measured as it is written, so broadcast decisions use its observed size instead of a plan estimate.
"""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.tagtide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and in-memory size in bytes.

    For results of `write_table`, `discard()` deletes the backing table, which must not be read afterwards.
    """

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any] = field(default_factory=dict)
    discard: Callable[[], None] = field(default=lambda: None, repr=False)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the session's broadcast limit."""
        limit = self.frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size <= int(limit)

    def select(self, *columns: Column | str) -> "Measured":
        """Drop or rename columns, keeping the bounds."""
        return self.bounding(self.frame.select(*columns))

    def where(self, condition: Column | str) -> "Measured":
        """Filter rows, keeping the bounds."""
        return self.bounding(self.frame.where(condition))

    def bounding(self, frame: DataFrame) -> "Measured":
        """Apply these bounds to another DataFrame that is known to be no larger."""
        return replace(self, frame=frame)

    def union(self, other: "Measured") -> "Measured":
        """Union both DataFrames by column name and sum their bounds."""
        return Measured(
            self.frame.unionByName(other.frame),
            self.rows + other.rows,
            self.size + other.size,
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir` or the context's checkpoint directory. Only local sessions may omit both."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tagtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame, **metrics: Column) -> Measured:
    """Materialize a DataFrame, truncate its lineage and measure it. `metrics` are extra aggregates to observe."""
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    checkpointed = frame.observe(
        observation, *_metric_columns(frame, metrics)
    ).checkpoint()
    return _to_measured(checkpointed, observation.get)


def checkpoint_and_clean_shuffle(frame: DataFrame, **metrics: Column) -> Measured:
    """Like `checkpoint`, but also delete the shuffle files used to compute the result.

    Use this for a sequence of large steps, where shuffle files would otherwise accumulate until garbage collection.
    """
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    observed = frame.observe(observation, *_metric_columns(frame, metrics))
    checkpointed = _to_measured(observed.checkpoint(), observation.get)
    observed.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def write_table(frame: DataFrame, **metrics: Column) -> Measured:
    """Like `checkpoint`, but materialize the result as a Parquet table.

    Use this for iterative self-joins: a checkpoint inherits its plan's size estimate,
    which is squared on every iteration until query planning becomes the bottleneck.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "table")
    observation = Observation()
    frame.observe(observation, *_metric_columns(frame, metrics)).write.parquet(path)

    def delete_table() -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)

    return replace(
        _to_measured(spark.read.schema(frame.schema).parquet(path), observation.get),
        discard=delete_table,
    )


def measure(frame: DataFrame, **metrics: Column) -> Measured:
    """Measure an already materialized DataFrame in a single scan."""
    return _to_measured(
        frame, frame.agg(*_metric_columns(frame, metrics)).first().asDict()
    )


def _metric_columns(frame: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    row_bytes = " + ".join(
        _bytes_sql(f"`{column.name}`", column.dataType) for column in frame.schema
    )
    return [
        F.expr("count(*) AS _rows"),
        F.expr(f"sum({_ROW_OVERHEAD_BYTES}L + {row_bytes}) AS _size"),
        *(aggregate.alias(name) for name, aggregate in metrics.items()),
    ]


def _to_measured(frame: DataFrame, metric_values: dict[str, Any]) -> Measured:
    metrics = dict(metric_values)
    return Measured(frame, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics)


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the number of bytes a value occupies in a row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _bytes_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
                    for subfield in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        key_bytes = _bytes_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{key_bytes} + {_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_bytes = _bytes_sql("element", data_type.elementType)
        return f"24 + coalesce(aggregate({expr}, 0L, (bytes, element) -> bytes + {element_bytes}), 0)"
    return "8"
