"""Helpers for row-level transformations and partitioning."""

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, monotonically_increasing_id, xxhash64


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cluster_parallelism(df: DataFrame) -> int:
    """Return the default parallelism, raised to at least the shuffle partition count under dynamic allocation."""
    spark = df.sparkSession
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions(df) if dynamic_allocation else 1,
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if there are fewer input files than cores.

    Large tables already have enough files and are not shuffled.
    """
    return (
        df.repartition(cluster_parallelism(df))
        if 0 < len(df.inputFiles()) < cluster_parallelism(df)
        else df
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a small result to reduce the number of output files without a shuffle."""
    return df.coalesce(cluster_parallelism(df))


def coalesce_splits(df: DataFrame, splits_per_task: int = 8) -> DataFrame:
    """Coalesce a few input splits into each task that emits a fixed-size sketch. A retry rereads only those splits."""
    return df.coalesce(
        max(
            cluster_parallelism(df),
            -(-df._jdf.rdd().getNumPartitions() // splits_per_task),
        )
    )


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def unique_column_name(col_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while col_name.lower() in existing_names:
        col_name += "_"
    return col_name


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer inlines a regular column's expression into every downstream filter that uses it,
    but does not inline the output of a generator.
    """
    return df.withColumn(col_name, explode(array(expr)))


def with_row_key(df: DataFrame, col_name: str = "row_key") -> DataFrame:
    """Add a unique key to every row, including duplicates, for regrouping after an explode.

    Each partition is sorted deterministically first, so a task retried after executor loss
    generates the same keys. Checkpoint the result before using it in two branches of a plan.
    """
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
    return sorted_df.withColumn(col_name, monotonically_increasing_id())
