"""Skew-tolerant joins between a large DataFrame and a lookup table of known size."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.rows import shuffle_partitions, unique_column_name


class LookupJoiner:
    """Join a DataFrame to one or more lookup tables on the same join keys.

    Small tables are broadcast to avoid a shuffle. Large tables use a salted sort-merge join: a key with more
    than half the rows of an average task is split into salt buckets of at most that size, and its lookup rows
    are replicated to each bucket. Key counts are computed lazily, before the first shuffle join.

    The broadcast limit is cumulative across joins, so a loop does not collect its state on every iteration.
    """

    def __init__(self, df: DataFrame, join_keys: str | Sequence[str]):
        self._rows = df
        self._keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
        self._broadcast_bytes = 0

    def join(
        self, lookup: Measured, how: str = "inner", may_broadcast: bool = True
    ) -> DataFrame:
        """Join the DataFrame to a lookup table. `how` is inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {how!r} join")
        if (
            may_broadcast
            and replace(lookup, size=self._broadcast_bytes + lookup.size).is_small
        ):
            self._broadcast_bytes += lookup.size
            return self._rows.join(broadcast(lookup.frame), self._keys, how)

        salt_col = unique_column_name("_salt", self._rows, lookup.frame)
        salted_df = self._rows.withColumn(salt_col, spark_partition_id() % self.parts)
        # Equal keys only hash to the same value if their data types match.
        salted_lookup = lookup.frame.withColumns(
            {key: col(key).cast(salted_df.schema[key].dataType) for key in self._keys}
        ).withColumn(salt_col, explode(sequence(lit(0), self.parts - 1)))
        return salted_df.join(
            salted_lookup.hint("merge"), [*self._keys, salt_col], how
        ).drop(salt_col)

    @cached_property
    def parts(self) -> Column:
        """The number of salt buckets for a row's key. At most two keys per shuffle partition get more than one."""
        hash_sql = "xxhash64({})".format(", ".join(f"`{key}`" for key in self._keys))
        key_counts = checkpoint(
            self._rows.groupBy(expr(hash_sql).alias("key")).count(),
            total=F.sum("count"),
        )
        bucket_size = max(
            1,
            -(
                -(key_counts.metrics["total"] or 0)
                // (2 * shuffle_partitions(self._rows))
            ),
        )
        skewed_hashes = defaultdict(list)
        for key, count in key_counts.frame.where(col("count") > bucket_size).collect():
            skewed_hashes[1 << ((count - 1) // bucket_size).bit_length()].append(
                f"{key:d}L"
            )
        cases = [
            f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {buckets}"
            for buckets, hashes in skewed_hashes.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def lookup_join(
    df: DataFrame, lookup: Measured, join_keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a single measured lookup table; see `LookupJoiner`."""
    return LookupJoiner(df, join_keys).join(lookup, how)
