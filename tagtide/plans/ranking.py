"""Distributed ranking that avoids sending an entire table or group to a single task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.rows import shuffle_partitions

Order = Sequence[Column | str]

# Tables with up to this many rows are numbered in a single task.
SINGLE_TASK_MAX_ROWS = 10_000
# Maximum number of top-k candidate rows to merge in a single task.
MERGE_ROWS = 10_000_000


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank`. Each task emits only its local top `k`."""
    if k * shuffle_partitions(df) > MERGE_ROWS:
        df = _prune_with_salting(df, [], order_by, k)
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based `rank`.

    Spark limits each group to `k` rows before the shuffle, but only for `k` up to `windowGroupLimitThreshold`.
    """
    if not group_cols:
        return top_k(df, order_by, k)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _prune_with_salting(df, group_cols, order_by, k)
    return _rank_and_limit(df, group_cols, order_by, k)


def _prune_with_salting(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Keep the top `k` rows per group and salt bucket, reducing the bucket count until one task can merge a group."""
    num_buckets = shuffle_partitions(df)
    buckets_per_task = max(2, MERGE_ROWS // k)
    while num_buckets > 1:
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(*df.columns), lit(num_buckets))
        )
        df = _rank_and_limit(salted_df, [*group_cols, "_salt"], order_by, k).drop(
            "_salt", "rank"
        )
        num_buckets = ceil(num_buckets / buckets_per_task)
    return df


def _rank_and_limit(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= k)


def number_rows(
    df: DataFrame,
    order_by: Order,
    col_name: str,
    single_task_limit: int = SINGLE_TASK_MAX_ROWS,
) -> Measured:
    """Assign consecutive 0-based row numbers in the given order.

    Small tables are numbered in a single task. Larger tables use a distributed sort, and each partition's
    row numbers are offset by the total row count of the preceding partitions.
    """
    head = top_k(df, order_by, single_task_limit + 1)
    numbered = checkpoint(head.select(*df.columns, (col("rank") - 1).alias(col_name)))
    if numbered.rows <= single_task_limit:
        return numbered

    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    ).frame
    partition_stats = sorted_df.groupBy("_part").agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_part")) - col("rows")
    offsets = checkpoint(
        partition_stats.select(
            "_part", (preceding_rows - col("first_place")).alias("_shift")
        )
    )
    row_number = (col("_place") + col("_shift")).cast("int")
    return checkpoint(
        lookup_join(sorted_df, offsets, "_part").select(
            *df.columns, row_number.alias(col_name)
        )
    )
