"""Configure and start streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# RocksDB keeps state on executor disks instead of the heap, and only the changelog is checkpointed per batch.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch handler and a function that reads the current result.

    The checkpoint is stored next to the output in the job's folder, so both are retained or deleted together.
    Without `on_batch`, rows are appended to `folder`/rows as Parquet, exactly once.
    """

    stream: DataFrame
    folder: str
    result: Callable[[], DataFrame]
    on_batch: Callable[[DataFrame, int], None] | None = None
    output_mode: str = "append"

    @classmethod
    def appending(cls, stream: DataFrame, folder: str) -> "StreamJob":
        """Create a job that appends the stream's rows to a Parquet sink."""
        return cls(
            stream,
            folder,
            lambda: stream.sparkSession.read.schema(stream.schema).parquet(
                f"{folder}/rows"
            ),
        )

    def start(
        self, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        `partitions` sets the state partition count (default: the session's shuffle partitions), fixed on first start.
        """
        writer = self.stream.writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        if self.on_batch is None:
            writer = writer.format("parquet").option("path", f"{self.folder}/rows")
        else:
            writer = writer.foreachBatch(self.on_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        with _state_settings(self.stream.sparkSession, partitions):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply state settings. A query copies the session config on start, so it is safe to restore after."""
    with _start_lock:
        overrides = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if partitions is not None:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
