"""Versioned Parquet tables for incremental jobs. Commits are atomic, so readers never see partial writes."""

import json
import uuid
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tagtide.sources.filesystem import Files


class VersionedTable:
    """A table made of Parquet directories and a versioned manifest that lists the current ones.

    Each write creates new directories and then commits the next manifest. If a job stops before the commit,
    the previous version stays current. Nothing is deleted; see `unused_folders`. Use one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark)
        manifest_paths = self._files.matches(f"{self.path}/versions/*.json")
        if not manifest_paths:
            raise FileNotFoundError(f"No table at {path}")
        self._current = json.loads(self._files.read_text(manifest_paths[-1]))

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> "VersionedTable":
        """Open a table or create an empty one. `partition_by` is a SQL expression for a non-null date or number."""
        files = Files(spark)
        manifest_path = _version_file(path.rstrip("/"), 0)
        if not files.exists(manifest_path):
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": partition_by,
            }
            files.publish_text(
                manifest_path,
                json.dumps({"version": 0, "batch": -1, "folders": [], **metadata}),
            )
        return cls(spark, path)

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written since the table was created."""
        return self._current["version"] == 0

    def has_batch(self, batch: int) -> bool:
        """Return whether the micro-batch with this id has already been committed."""
        return batch <= self._current["batch"]

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self.appends)

    @property
    def appends(self) -> Counter[str]:
        """The number of writes contributing to each partition's current rows."""
        return Counter(map(_partition_of, self._current["folders"]))

    @property
    def partition(self) -> Column | None:
        """The expression for a row's partition name, or None if the table is unpartitioned."""
        partition_expr = self._current["partition_by"]
        return None if partition_expr is None else expr(partition_expr).cast("string")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`."""
        schema = StructType.fromJson(self._current["schema"])
        paths = [
            f"{self.path}/data/{folder}" for folder in self._folders_in(partitions)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows to the table."""
        self.replace(df, partitions=(), batch=batch)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the whole table or the given partitions. `df` may safely be derived from `read`."""
        replaced_folders = set(self._folders_in(partitions))
        folders = [
            folder
            for folder in self._current["folders"]
            if folder not in replaced_folders
        ] + self._write(df)
        next_manifest = {
            **self._current,
            "version": self._current["version"] + 1,
            "folders": folders,
        }
        if batch is not None:
            next_manifest["batch"] = batch
        self._files.publish_text(
            _version_file(self.path, next_manifest["version"]),
            json.dumps(next_manifest),
        )
        self._current = next_manifest

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by the current version, for a retention job to delete between runs."""
        pattern = "*/part=*" if self._current["partition_by"] else "*"
        referenced_paths = {
            self._files.qualified(f"{self.path}/data/{folder}")
            for folder in self._current["folders"]
        }
        return [
            path
            for path in self._files.matches(f"{self.path}/data/{pattern}")
            if path not in referenced_paths
        ]

    def _folders_in(self, partitions: Collection[str] | None) -> list[str]:
        folders = self._current["folders"]
        return (
            folders
            if partitions is None
            else [folder for folder in folders if _partition_of(folder) in partitions]
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        path = f"{self.path}/data/{write_id}"
        df = df.to(StructType.fromJson(self._current["schema"]))
        if self.partition is None:
            df.write.parquet(path)
            return [write_id]
        df.withColumn("part", self.partition).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(path)
        return [
            f"{write_id}/part={_partition_of(folder)}"
            for folder in self._files.matches(f"{path}/part=*")
        ]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def _version_file(path: str, version: int) -> str:
    return f"{path}/versions/{version:012d}.json"


def _partition_of(folder: str) -> str:
    return folder.rpartition("/part=")[2]
