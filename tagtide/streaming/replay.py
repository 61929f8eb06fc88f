"""Replay a stored table through a streaming job, for backfills and test runs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tagtide.plans.rows import cluster_parallelism, shuffle_partitions
from tagtide.sources.filesystem import Files
from tagtide.sources.posts import stream_lines
from tagtide.streaming.job import StreamJob

BATCHES = 3

_BYTES_PER_PARTITION = 16 * 1024 * 1024


def with_batch(
    df: DataFrame, order_by: Column, num_batches: int = BATCHES
) -> DataFrame:
    """Add a zero-based `batch` column that splits rows by approximate quantiles of the numeric `order_by`."""
    keyed_df = df.withColumn("batch", order_by)
    fractions = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        keyed_df.agg(percentile_approx("batch", fractions, 100)).first()[0] or []
    )
    return keyed_df.withColumn(
        "batch",
        sum(((col("batch") > boundary).cast("int") for boundary in boundaries), lit(0)),
    )


class Replay:
    """Stage rows as files partitioned by `batch` and move them into a stream's input folder one batch at a time.

    With `as_lines`, the `line` column is written as JSON Lines; otherwise all columns are written as Parquet.
    """

    def __init__(self, df: DataFrame, folder: str, as_lines: bool = False):
        spark = df.sparkSession
        self._files = Files(spark)
        self.inbox = f"{folder}/inbox"
        self._files.make_folder(self.inbox)
        if as_lines:
            df.select("line", "batch").write.partitionBy("batch").text(
                f"{folder}/staged"
            )
            self.stream = stream_lines(spark, self.inbox)
        else:
            df.write.partitionBy("batch").parquet(f"{folder}/staged")
            reader = spark.readStream.schema(df.drop("batch").schema).option(
                "recursiveFileLookup", "true"
            )
            self.stream = reader.parquet(self.inbox)
        staged = self._files.describe(f"{folder}/staged/batch=*")
        self._waiting = sorted(
            (int(batch.path.rpartition("=")[2]), batch.path) for batch in staged
        )
        # Spark cannot adaptively coalesce a stream's small partitions, so size them from the known input size.
        target_partitions = sum(batch.size for batch in staged) // _BYTES_PER_PARTITION
        self._partitions = min(
            shuffle_partitions(df), max(cluster_parallelism(df), target_partitions)
        )

    @property
    def remaining(self) -> int:
        """The number of batches not yet delivered."""
        return len(self._waiting)

    def deliver(self) -> None:
        """Move the next batch into the input folder."""
        batch_id, path = self._waiting.pop(0)
        self._files.move(path, f"{self.inbox}/batch-{batch_id}")

    def run(self, job_factory: Callable[[DataFrame], StreamJob]) -> DataFrame:
        """Replay all batches through a job, restarting it before the last batch, and return its result."""
        for reserved_batches in (1, 0):
            job = job_factory(self.stream)
            query = job.start(self._partitions)
            try:
                while self.remaining > reserved_batches:
                    self.deliver()
                    # Wait twice: the first call may return based on a file listing taken just before the delivery.
                    query.processAllAvailable()
                    query.processAllAvailable()
            finally:
                query.stop()
        return job.result()
