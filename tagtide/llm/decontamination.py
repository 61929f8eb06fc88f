"""Benchmark contamination detection in training documents, using spaced seeds to tolerate word substitutions.

A seed is the hash of the words that a mask selects from a window. Documents and benchmark items are joined on seed.
Each row carries its context words, so candidate matches can then be verified position by position.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, xxhash64

from tagtide.llm.tasks import Columns, map_batches, split_batches, sanitized_text
from tagtide.llm.words import normalized_word_hashes
from tagtide.plans.checkpoints import Measured, checkpoint, write_table
from tagtide.plans.joins import lookup_join
from tagtide.plans.rows import unique_column_name

# A Bloom filter of benchmark seeds drops nearly all non-matching seeds before the join. It is capped at 64 MiB:
# beyond about 30 million seeds, only its false positive rate grows.
MAX_FILTER_BITS = 1 << 29
_FILTER_BITS_PER_SEED = 256
_FILTER_SHIFTS = (0, 17, 34)

# Padding for positions outside a document or an item. The values never match each other or any word hash.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1
_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is `window` aligned positions with at most `substitutions` mismatches.

    Words are compared in lower case and without punctuation. A 0 in a mask ignores that position. The masks must be
    lossless: for any placement of the substitutions, some mask fits in the window without selecting any of them.
    Items too short for that rule must match in full, and items shorter than every mask never match.
    """

    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError("A mask is made of 0 and 1, and begins and ends with 1")
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "The window must be longer than the number of substitutions, and at most 32"
            )
        placements = [
            {start + offset for offset in mask_offsets}
            for mask_offsets in self.offsets
            for start in range(self.window - mask_offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions selected by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


DEFAULT_SEEDS = SpacedSeeds()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per overlapping `doc_id` and `item_id`, with the document span `[first_word, end_word)`."""
    matches = _find_verified_matches(
        docs, checkpoint(_item_seeds(benchmark, seeds).distinct()), seeds
    )
    return matches.groupBy("owner.doc_id", "item_id").agg(*_span_aggregates())


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Add `contaminated` and, where it is true, the smallest overlapping `item_id`, `first_word` and `end_word`.

    `benchmark` has `item_id` and `text` columns. Null and empty texts on either side never match, and an empty
    benchmark flags nothing. Each row is checked independently on its full text, even if its id is null or duplicated.
    """
    # Deduplicate the seeds of passages shared by several items, such as a prompt, to avoid join fan-out.
    passages = _item_seeds(benchmark, seeds).groupBy("seed", "item_words", "needed")
    matches = _find_verified_matches(
        docs, checkpoint(passages.agg(F.min("item_id").alias("item_id"))), seeds
    )
    join_key = unique_column_name("_key", docs)
    overlap_col = unique_column_name("_finding", docs)
    overlaps = (
        matches.groupBy("owner")
        .agg(struct(F.min("item_id").alias("item_id"), *_span_aggregates()))
        .toDF(join_key, overlap_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, _document_key()),
        checkpoint(overlaps),
        join_key,
        "left",
    )
    details = {
        name: col(overlap_col)[name] for name in ("item_id", "first_word", "end_word")
    }
    return joined.withColumns(
        {"contaminated": col(overlap_col).isNotNull(), **details}
    ).drop(join_key, overlap_col)


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
    ]


def _item_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    seed_rows = _explode_seeds(
        benchmark.select(col("item_id").alias("owner"), sanitized_text()),
        seeds,
        _ITEM_EDGE,
    )
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions))
    return seed_rows.select("seed", "words", min_matches, "owner").toDF(
        "seed", "item_words", "needed", "item_id"
    )


def _find_verified_matches(
    docs: DataFrame, item_seeds: Measured, seeds: SpacedSeeds
) -> DataFrame:
    """Return the seed hits that have enough matching words in a surrounding window, with the span of those words."""
    bloom_filter_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    candidates = _explode_seeds(
        docs.select(_document_key().alias("owner"), sanitized_text()),
        seeds,
        _DOCUMENT_EDGE,
        bloom_filter_bc,
    )
    # Materialize the candidates if the lookup join needs a shuffle, because it then reads them twice.
    hits = lookup_join(
        candidates if item_seeds.is_small else write_table(candidates).frame,
        item_seeds,
        "seed",
    )

    equal_bits = " | ".join(
        f"if(words[{i}] = item_words[{i}], {1 << i}L, 0L)"
        for i in range(seeds.lead + seeds.window)
    )
    windows = [
        f"equal & {((1 << seeds.window) - 1) << start}L"
        for start in range(seeds.lead + 1)
    ]
    matched_bits = " | ".join(
        f"if(bit_count({window}) >= needed, {window}, 0L)" for window in windows
    )
    return (
        hits.selectExpr("*", f"explode(array({equal_bits})) AS equal")
        .selectExpr("*", f"explode(array({matched_bits})) AS matched")
        .where("matched != 0")
        .selectExpr(
            "owner",
            "item_id",
            f"position - {seeds.lead} + bit_count((matched & -matched) - 1) AS first_word",
            f"position - {seeds.lead} + length(bin(matched)) AS end_word",
        )
    )


def _build_bloom_filter(item_seeds: Measured) -> np.ndarray:
    n_bits = min(
        MAX_FILTER_BITS,
        1 << (_FILTER_BITS_PER_SEED * (item_seeds.rows + 1)).bit_length(),
    )
    bit_indices = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _FILTER_SHIFTS
    )
    cells = (
        item_seeds.frame.selectExpr(f"explode(array({bit_indices})) AS place")
        .groupBy(expr("int(place >> 6) AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _apply_bloom_filter(
    bloom_filter: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for shift in _FILTER_SHIFTS:
        bit_indices = (hashes >> shift).view(np.int64) & (8 * len(bloom_filter) - 1)
        passed = np.flatnonzero(
            bloom_filter.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8)
            & 1
        )
        starts, hashes = starts[passed], hashes[passed]
    return starts, hashes


def _explode_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    pad_value: int,
    bloom_filter_bc: Broadcast | None = None,
) -> DataFrame:
    """Return one row per seed that passes the optional Bloom filter, with 31-bit hashes of its context `words`."""
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = normalized_word_hashes(batch["text"])
            candidates = [words.windows(mask_offsets) for mask_offsets in seeds.offsets]
            candidates = (
                [
                    _apply_bloom_filter(bloom_filter_bc.value, *windows)
                    for windows in candidates
                ]
                if bloom_filter_bc
                else candidates
            )
            starts, hashes = map(np.concatenate, zip(*candidates, strict=True))
            all_row_indices = words.owners[starts]
            for chunk_start in range(0, len(starts), _BATCH_ROWS):
                chunk = slice(chunk_start, chunk_start + _BATCH_ROWS)
                row_indices = all_row_indices[chunk]
                positions = starts[chunk] - words.firsts[row_indices]
                lengths = words.counts[row_indices]
                in_bounds = (positions[:, None] + context_offsets >= 0) & (
                    positions[:, None] + context_offsets < lengths[:, None]
                )
                context_hashes = (
                    words.hashes.take(
                        starts[chunk, None] + context_offsets, mode="clip"
                    )
                    >> 33
                    | 2
                ).astype(np.int32)
                list_offsets = np.arange(
                    0, context_hashes.size + 1, len(context_offsets), dtype=np.int32
                )
                yield {
                    "owner": batch["owner"].take(row_indices),
                    "n_words": lengths,
                    "position": positions,
                    "seed": hashes[chunk].view(np.int64),
                    "words": pa.ListArray.from_arrays(
                        list_offsets,
                        np.where(in_bounds, context_hashes, pad_value).ravel(),
                    ),
                }

    owner_type = texts.schema["owner"].dataType.simpleString()
    return map_batches(
        texts,
        extract_seeds,
        f"owner {owner_type}, n_words BIGINT, position BIGINT, seed BIGINT, words ARRAY<INT>",
    )
