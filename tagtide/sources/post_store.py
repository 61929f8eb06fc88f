"""A merge-on-read table of posts that supports upserts and deletes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, percentile_approx

from tagtide.operators.updates import latest_updates
from tagtide.plans.checkpoints import Measured, measure
from tagtide.plans.joins import lookup_join
from tagtide.schemas import POST_COLUMNS, POST_UPDATE
from tagtide.sources.filesystem import Files
from tagtide.sources.versioned import VersionedTable

ROWS_PER_RANGE = 5_000_000
# Compact a range once this many batches have been appended to its delta partition.
PENDING_BATCHES = 16


class PostStore:
    """Posts range-partitioned by id. Each range has a base partition and a delta partition of pending updates.

    A merge only appends its batch to the affected delta partitions. `read` applies the deltas to the base rows,
    and compaction persists the result. Base rows retain their update id and deletes are kept as tombstones,
    so a late-arriving older update can never overwrite a newer one or restore a deleted post.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    @classmethod
    def create(
        cls, posts: DataFrame, path: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> "PostStore":
        """Create a store from flat posts, failing if one already exists at `path`."""
        spark = posts.sparkSession
        if (
            Files(spark).exists(f"{path}/versions")
            and not VersionedTable(spark, path).is_new
        ):
            raise FileExistsError(path)
        id_count, quartiles = posts.agg(
            F.count("id"), percentile_approx("id", [0.25, 0.75], 100)
        ).first()
        id_spacing = (
            max(1, 2 * (quartiles[1] - quartiles[0]) // id_count) if id_count else 1
        )
        partition_expr = f"2 * coalesce(id DIV {min(max(2, id_spacing * rows_per_range), 2**62):d}, 0) + int(is_pending)"
        base_df = (
            posts.select(POST_COLUMNS)
            .to(POST_UPDATE)
            .withColumn("is_pending", lit(False))
        )
        VersionedTable.open_or_create(
            spark, path, base_df.schema, partition_expr
        ).replace(base_df)
        return cls(spark, path)

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of updates atomically. Merges are idempotent, and batches may arrive in any order."""
        self._table.append(
            latest_updates(updates.to(POST_UPDATE)).withColumn("is_pending", lit(True))
        )
        self.compact(PENDING_BATCHES)

    def compact(self, min_batches: int = 1) -> None:
        """Merge deltas into the base partition of each range with at least `min_batches` pending batches."""
        ranges = [
            int(name) // 2
            for name, count in self._table.appends.items()
            if int(name) % 2 and count >= min_batches
        ]
        if ranges:
            compacted_df = self._in_force(ranges, POST_UPDATE.names).withColumn(
                "is_pending", lit(False)
            )
            self._table.replace(
                compacted_df, _base_partitions(ranges) | _delta_partitions(ranges)
            )

    def read(self) -> DataFrame:
        """Return the current snapshot, excluding deleted posts."""
        current_df = self._in_force(
            {int(name) // 2 for name in self._table.partitions}, POST_UPDATE.names
        )
        return current_df.where("is_deleted IS NOT TRUE").select(POST_COLUMNS)

    def rows_of(self, ids: Measured, columns: list[str]) -> DataFrame:
        """Return the current rows for `ids`, including tombstones. Only the matching ranges are scanned."""
        partitions_df = ids.frame.withColumn("is_pending", lit(False)).agg(
            collect_set(self._table.partition)
        )
        current_df = self._in_force(
            {int(name) // 2 for name in partitions_df.first()[0]}, columns
        )
        return lookup_join(current_df, ids, "id", "left_semi")

    def _in_force(self, ranges: Collection[int], columns: list[str]) -> DataFrame:
        """Read `ranges` with their deltas applied. Ranges without deltas skip the joins."""
        updated_ranges = {
            int(name) // 2
            for name in _delta_partitions(ranges) & self._table.partitions
        }
        unchanged_df = self._table.read(
            _base_partitions(set(ranges) - updated_ranges)
        ).select(columns)
        if not updated_ranges:
            return unchanged_df
        base_df, delta_df = (
            self._table.read(get_partitions(updated_ranges)).select(columns)
            for get_partitions in (_base_partitions, _delta_partitions)
        )
        delta_ids = measure(delta_df.select("id"))
        prior_updates_df = lookup_join(
            base_df.where(col("update_id").isNotNull()), delta_ids, "id", "left_semi"
        )
        latest_df = latest_updates(delta_df.unionByName(prior_updates_df))
        return unchanged_df.unionByName(
            lookup_join(base_df, delta_ids, "id", "left_anti")
        ).unionByName(latest_df)


def _base_partitions(ranges: Collection[int]) -> set[str]:
    return {str(2 * range_id) for range_id in ranges}


def _delta_partitions(ranges: Collection[int]) -> set[str]:
    return {str(2 * range_id + 1) for range_id in ranges}
