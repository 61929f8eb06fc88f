"""Multiply sparse rows by a weight matrix using one join and one aggregation.

Joining words to a (word, topic, weight) table would duplicate every common word once per topic. Instead,
each key's weights are packed into arrays, so the join yields one row per key and block of
columns, and all columns in a block are summed together in generated code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    transform,
)

from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join

BLOCK_WIDTH = 32


@dataclass(frozen=True)
class WeightMatrix:
    """Weights by key and column index, stored as rows of (*keys, block, weights)."""

    table: Measured
    keys: tuple[str, ...]
    width: int
    blocks: int

    @classmethod
    def pack(
        cls,
        entries: DataFrame,
        keys: Sequence[str],
        index_col: str,
        weight_col: str,
        num_columns: int,
        every_block: bool = False,
    ) -> "WeightMatrix":
        """Build the matrix from one row per key and column index, with indices in [0, `num_columns`).

        Missing weights are null. Blocks in which a key has no weight are omitted unless `every_block` is set.
        """
        width = max(1, min(num_columns, BLOCK_WIDTH))
        num_blocks = max(1, -(-num_columns // width))
        block_sql = (
            f"explode(sequence(0, {num_blocks - 1}))"
            if every_block
            else f"int({index_col} DIV {width})"
        )
        weights = _array(
            width,
            f"max(if({index_col} = block * {width} + {{slot}}, {weight_col}, NULL))",
        )
        packed = (
            entries.withColumn("block", expr(block_sql))
            .groupBy(*keys, "block")
            .agg(weights.alias("weights"))
        )
        return cls(checkpoint(packed), tuple(keys), width, num_blocks)

    def each_slot(self, sql_template: str) -> Column:
        """Build an array with one SQL expression per column in a block, replacing `{slot}` with its offset."""
        return _array(self.width, sql_template)

    def column_at(self, slot: Column) -> Column:
        """Convert an offset within the row's block to a matrix column index."""
        return (col("block") * self.width + slot).cast("int")

    def attach(self, df: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Join `df` to the matrix on its keys, adding the `block` and `weights` columns."""
        if not keep_unmatched:
            return lookup_join(df, self.table, self.keys)
        return lookup_join(df, self.table, self.keys, "left").withColumn(
            "block", coalesce("block", lit(0))
        )

    def sum_by(
        self, df: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Sum the weights per group into (*group_cols, block, sums), along with any extra aggregates.

        Every group is kept. A sum is null if none of its rows has a weight.
        """
        sums = self.each_slot("sum(weights[{slot}])").alias("sums")
        return (
            self.attach(df, keep_unmatched=True)
            .groupBy(*group_cols, "block")
            .agg(sums, *aggregates)
        )

    def with_heaviest(
        self, sums: DataFrame, across: Sequence[str] = (), tolerance: float = 0
    ) -> DataFrame:
        """Add `best_sum`, the maximum sum, and `best_column`, the lowest index with a sum within `tolerance` of it.

        If `across` is given, both are computed over a window partitioned by those columns.
        Both are null if all sums are null.
        """
        window = Window.partitionBy(*across)
        best_sum = col("best_sum")
        if across and not tolerance:
            # Only a row's maximum can be the group's maximum, so shuffle two values per row instead of all its sums.
            row_max = self.with_heaviest(sums).withColumn(
                "_best", expr("struct(best_sum, -best_column AS negated)")
            )
            best_cols = {
                "best_sum": col("_best.best_sum"),
                "best_column": -col("_best.negated"),
            }
            return (
                row_max.withColumn("_best", F.max("_best").over(window))
                .withColumns(best_cols)
                .drop("_best")
            )
        if tolerance:
            position = array_position(
                transform("sums", lambda value: value >= best_sum - tolerance), True
            )
        else:
            position = array_position("sums", best_sum)
        max_sum = array_max("sums")
        best_index = self.column_at(nullif(position, lit(0)) - 1)
        if across:
            max_sum = F.max(max_sum).over(window)
            best_index = F.min(best_index).over(window)
        return (
            sums.withColumn("best_sum", max_sum)
            .withColumn("best_column", best_index)
            .drop("sums")
        )

    def heaviest_by(
        self, df: DataFrame, group_cols: Sequence[str], tolerance: float = 0
    ) -> DataFrame:
        """Return one row of (*group_cols, best_column, best_sum) per group."""
        sums = self.sum_by(df, group_cols)
        if self.blocks == 1:
            return self.with_heaviest(sums, tolerance=tolerance).drop("block")
        return self.with_heaviest(sums, group_cols, tolerance).drop("block").distinct()

    @property
    def fits_in_tasks(self) -> bool:
        """Whether the matrix has a single block and key column, and is small enough to broadcast."""
        return self.blocks == 1 and len(self.keys) == 1 and self.table.is_small

    def heaviest_of(self, keys: Column) -> Column:
        """Compute (best_column, best_sum) per array of keys. Requires positive integer weights and `fits_in_tasks`."""
        table = self.table.frame.toArrow()
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .fill_null(0)
            .to_numpy()
            .reshape(-1, self.width)
        )
        sc = self.table.frame.sparkSession.sparkContext
        broadcast_matrix = sc.broadcast(
            (table[self.keys[0]].combine_chunks(), weights.T.copy())
        )

        @arrow_udf("best_column INT, best_sum BIGINT")
        def find_best_column(key_lists: pa.Array) -> pa.Array:
            matrix_keys, columns = broadcast_matrix.value
            matches = pc.index_in(key_lists.flatten(), matrix_keys)
            row_idx = (
                pc.list_parent_indices(key_lists).filter(matches.is_valid()).to_numpy()
            )
            key_idx = matches.drop_null()
            sums = np.array(
                [
                    np.bincount(row_idx, column[key_idx], len(key_lists))
                    for column in columns
                ],
                np.int64,
            )
            best = [sums.argmax(axis=0).astype(np.int32), sums.max(axis=0)]
            return pa.StructArray.from_arrays(
                best, ["best_column", "best_sum"], mask=pa.array(best[1] == 0)
            )

        return find_best_column(keys)


def _array(width: int, sql_template: str) -> Column:
    return expr(
        "array({})".format(
            ", ".join(sql_template.format(slot=slot) for slot in range(width))
        )
    )
