"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tagtide.llm.tasks import prepare_tasks
from tagtide.plans.checkpoints import write_table
from tagtide.plans.rows import with_row_key


def training_costs(
    lengths: Sequence[int], overhead: float = 128, attention: float = 1 / 49_152
) -> dict[int, float]:
    """Return the cost of each sequence length in token equivalents: fixed overhead, tokens and quadratic attention."""
    return {length: overhead + length + attention * length**2 for length in lengths}


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack all tokens of the documents, given as `doc_id` and `n_tokens`, into sequences, minimizing total cost.

    `costs` maps each allowed sequence length to its cost. Only documents that exceed the maximum length are split,
    into pieces of that length and a remainder. The pieces are hash-partitioned into shards of about `shard_pieces`,
    and each shard is packed in one task by `find_cheapest_plan`.

    Returns one row per piece: `doc_id`, `piece`, `token_start` and `n_tokens` locate it in the document, and
    `sequence_id`, `sequence_offset`, `sequence_tokens` and `capacity` describe its placement. Sequence ids are unique
    but not consecutive. Every row is packed, including duplicates and null ids; pieces of equal length are ordered
    by id. A row whose `n_tokens` is null or not positive yields one piece of 0 tokens with null placement columns.
    Other columns are ignored.
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError("Lengths and the shard size must be positive")
    prepare_tasks(docs.sparkSession)
    costs, max_length = dict(costs), max(costs)
    lengths = docs.select(
        "doc_id", greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    )
    last_piece = expr(f"greatest(n_tokens - 1, 0) DIV {max_length}")
    materialized = write_table(with_row_key(lengths), pieces=F.sum(last_piece + 1))
    n_shards = max(1, ceil((materialized.metrics["pieces"] or 0) / shard_pieces))

    pieces = materialized.frame.withColumn(
        "piece", explode(sequence(lit(0), last_piece))
    ).select(
        "doc_id",
        "piece",
        (col("piece") * max_length).alias("token_start"),
        least(col("n_tokens") - col("piece") * max_length, lit(max_length)).alias(
            "n_tokens"
        ),
        pmod(xxhash64("row_key", "piece"), lit(n_shards)).alias("shard"),
    )
    placement = dict.fromkeys(
        ("sequence_id", "sequence_offset", "sequence_tokens", "capacity"),
        lit(None).cast("long"),
    )
    schema = pieces.drop("shard").withColumns(placement).schema
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, n_shards, costs), schema
    )


def _pack_shard(
    pieces: pa.Table, n_shards: int, costs: Mapping[int, float]
) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    plan = find_cheapest_plan(
        [length for length in pieces["n_tokens"].to_pylist() if length], costs
    )
    bins = np.array(plan.bins, np.int64)
    placement = {
        "sequence_id": bins * n_shards + pieces["shard"][0].as_py(),
        "sequence_offset": np.array(plan.offsets, np.int64),
        "sequence_tokens": np.array(plan.fills, np.int64)[bins],
        "capacity": np.array(plan.capacities, np.int64)[bins],
    }
    null_padding = pa.nulls(len(pieces) - len(bins), pa.int64())
    for name, values in placement.items():
        pieces = pieces.append_column(
            name, pa.concat_arrays([pa.array(values), null_padding])
        )
    return pieces.drop_columns("shard")


class PackingPlan(NamedTuple):
    """The bin index and offset of each piece, and the token count and capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    fills: list[int]
    capacities: list[int]


def find_cheapest_plan(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> PackingPlan:
    """Return the cheapest of several best-fit packings of `lengths`, given in descending order.

    A piece that fits no open bin opens a new one, using the large-enough size with the lowest cost per token. That
    can waste space, for example when each piece fills just over half a bin. So packing is also tried with the
    smaller sizes, and with the larger ones, reserved for pieces that need them.
    """
    sizes = sorted(costs)
    by_cost = sorted(sizes, key=lambda size: costs[size] / size)
    size_preferences = [sizes[start:] for start in range(len(sizes))] + [
        sizes[:end] for end in range(1, len(sizes))
    ]
    strategies = dict.fromkeys(
        tuple(
            min(
                (size for size in by_cost if size >= min_size),
                key=lambda size: size not in preferred,
            )
            for min_size in sizes
        )
        for preferred in size_preferences
    )
    plans = (
        pack_best_fit(lengths, sizes, new_bin_sizes) for new_bin_sizes in strategies
    )
    return min(plans, key=lambda plan: sum(map(costs.get, plan.capacities)))


def pack_best_fit(
    lengths: Sequence[int], sizes: Sequence[int], new_bin_sizes: Sequence[int]
) -> PackingPlan:
    """Assign each piece to the tightest-fitting bin, then shrink each bin to the smallest size that holds its contents.

    A piece that fits no open bin, and needs at least `sizes[i]`, opens a bin of size `new_bin_sizes[i]`.
    """
    bins, offsets, bin_loads = [], [], []
    gaps, bins_by_gap = [], defaultdict(list)
    for length in lengths:
        gap_index = bisect_left(gaps, length)
        if gap_index == len(gaps):
            bin_index = len(bin_loads)
            gap = new_bin_sizes[bisect_left(sizes, length)]
            bin_loads.append(0)
        else:
            gap = gaps[gap_index]
            bin_index = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        bins.append(bin_index)
        offsets.append(bin_loads[bin_index])
        bin_loads[bin_index] += length
        if remaining := gap - length:
            if not bins_by_gap[remaining]:
                insort(gaps, remaining)
            bins_by_gap[remaining].append(bin_index)
    return PackingPlan(
        bins,
        offsets,
        bin_loads,
        [sizes[bisect_left(sizes, load)] for load in bin_loads],
    )
