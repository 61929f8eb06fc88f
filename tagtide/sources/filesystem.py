"""Small-file operations on any Hadoop-compatible file system available to the Spark session."""

import uuid
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Glob for the contents of a Spark output directory: part files, partition directories and hidden metadata.
SPARK_OUTPUT = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


class PathInfo(NamedTuple):
    """A file or directory path and its total size in bytes."""

    path: str
    size: int


class Files:
    """Hadoop FileSystem wrapper for metadata files and directory listings. Data I/O always goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths matching a path or glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def holds_only(self, path: str, pattern: str) -> bool:
        """Return whether `path` is a directory whose entries all match a glob pattern."""
        fs, hadoop_path = self._locate(path)
        if not fs.getFileStatus(hadoop_path).isDirectory():
            return False
        return len(fs.globStatus(self._path_class(hadoop_path, pattern)) or []) == len(
            fs.listStatus(hadoop_path)
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def describe(self, pattern: str) -> list[PathInfo]:
        """Return the path and total size of each file or directory matching the pattern."""
        path_infos = []
        for path in self.matches(pattern):
            fs, hadoop_path = self._locate(path)
            path_infos.append(
                PathInfo(path, fs.getContentSummary(hadoop_path).getLength())
            )
        return path_infos

    def fingerprint(self, pattern: str) -> str:
        """Hash the path, size and modification time of all matching files, recursing into directories."""
        fs, hadoop_path = self._locate(pattern)
        stack = list(fs.globStatus(hadoop_path) or [])
        file_stats = []
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack += fs.listStatus(status.getPath())
            else:
                file_stats.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return sha256(repr(sorted(file_stats)).encode()).hexdigest()


def check_paths(
    spark: SparkSession, input_path: str, *output_paths: str, replaced: bool = True
) -> None:
    """Fail fast on a missing input, or on outputs that overlap it or each other or would overwrite unrelated files."""
    if not input_path or not all(output_paths):
        raise ValueError("A path is missing")
    files = Files(spark)
    used_paths = files.matches(input_path)
    if not used_paths:
        raise FileNotFoundError(f"No input at {input_path}")
    for output in map(files.qualified, output_paths):
        for used_path in used_paths:
            shorter, longer = sorted(
                (output.rstrip("/") + "/", used_path.rstrip("/") + "/"), key=len
            )
            if longer.startswith(shorter):
                raise ValueError(f"The output {output} overlaps {used_path}")
        if replaced:
            check_replaceable(spark, output)
        used_paths.append(output)


def check_replaceable(
    spark: SparkSession, path: str, allowed_pattern: str = SPARK_OUTPUT
) -> None:
    """Raise if `path` contains anything but previous output, so that a mistyped path cannot cause data loss."""
    files = Files(spark)
    if files.exists(path) and not files.holds_only(path, allowed_pattern):
        raise ValueError(
            f"{path} is not the output of an earlier run, so it will not be replaced"
        )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer whose `save()` overwrites any previous output at `path`."""
    check_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )
