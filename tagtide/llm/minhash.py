"""Shingle sets, MinHash signatures, and the similarity checks that run on executors."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagtide.llm.words import (
    ASCII_LOWER,
    segment_positions,
    mix64,
    salted_hash,
    split_words,
    segment_sums,
)

# Maximum probability that the signature check rejects a pair exactly at the similarity threshold.
_VERIFICATION_ERROR_RATE = 1e-7


class ShingleSets(NamedTuple):
    """The 64-bit hashes of each text's distinct shingles, sorted per text, and the size of each set."""

    values: np.ndarray
    sizes: np.ndarray

    def as_bytes(self) -> list[bytes]:
        """Serialize each set to bytes."""
        return [
            self.values[start:end].tobytes()
            for start, end in pairwise([0, *accumulate(self.sizes.tolist())])
        ]

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per set. Identical sets have identical fingerprints."""
        halves = [
            segment_sums(values, self.sizes)
            for values in (self.values, mix64(~self.values))
        ]
        return [row.tobytes() for row in np.column_stack(halves)]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of `shingle_words` words, split on ASCII whitespace and with
    A-Z lowercased. A shorter text is a single shingle, and a text without words has none. Two texts match if the
    Jaccard similarity of their sets is at least `similarity`. With the default bands, the probability that a pair
    shares no band is 3e-6 at similarity 0.8 and 2e-9 at 0.85.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 42
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Counts must be positive, and the similarity above 0 and at most 1"
            )

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature positions required before two shingle sets are compared."""
        threshold, cdf = self._threshold, 0
        for k in range(self.length):
            cdf += (
                comb(self.length, k)
                * threshold**k
                * (1 - threshold) ** (self.length - k)
            )
            if cdf > _VERIFICATION_ERROR_RATE:
                return k
        return self.length

    @cached_property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        words = split_words(texts, ASCII_LOWER)
        _, values = words.windows(range(self.shingle_words))
        counts = np.maximum(words.counts - self.shingle_words + 1, 0)

        is_short = (counts == 0) & (words.counts > 0)
        lengths = words.counts[is_short]
        short_hashes = segment_sums(
            salted_hash(
                words.hashes[is_short[words.owners]], segment_positions(lengths)
            ),
            lengths,
        )
        values = np.insert(values, np.cumsum(counts)[is_short], short_hashes)
        counts = counts + is_short

        offsets = [0, *accumulate(counts[counts > 0].tolist())]
        for start, end in pairwise(offsets):
            values[start:end].sort()
        is_first_occurrence = values != np.roll(values, 1)
        is_first_occurrence[offsets[:-1]] = True
        return ShingleSets(
            values[is_first_occurrence], segment_sums(is_first_occurrence, counts)
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute each set's signature: its minimum under each multiply-add hash function, rehashed to one byte."""
        factors, addends = (
            (mix64(np.arange(1, 2 * self.length + 1, dtype=np.uint64)) >> 32)
            .astype("u4")
            .reshape(2, -1)
        )
        is_nonempty = sets.sizes > 0
        offsets = (np.cumsum(sets.sizes) - sets.sizes)[is_nonempty]
        keys = (sets.values >> 32).astype(np.uint32)
        min_hashes = np.empty((self.length, len(offsets)), np.uint32)
        hashed = np.empty_like(keys)
        for row, factor, addend in zip(min_hashes, factors | 1, addends, strict=True):
            np.multiply(keys, factor, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, offsets, out=row)
        signatures = np.zeros((len(sets.sizes), self.length), np.uint8)
        signatures[is_nonempty] = mix64(min_hashes.T.astype(np.uint64)) >> 56
        return signatures

    def confirm(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check which candidate sets meet the Jaccard threshold with `query`, using exact integer arithmetic."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        overlap = segment_sums(
            query.take(np.searchsorted(query, flattened), mode="clip") == flattened,
            sizes,
        )
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            len(query) + sizes - overlap
        )


class DocumentSketch(NamedTuple):
    """A document's current component id, MinHash signature and shingle set, as used within a task."""

    component: int
    signature: np.ndarray
    shingles: np.ndarray


class DocumentBlock:
    """A bounded in-memory block of documents that a stream of other documents can be compared against."""

    def __init__(self, minhash: MinHash, members: list[DocumentSketch]):
        self._minhash, self._members = minhash, members
        self._components = np.array([member.component for member in members])
        self._signatures = np.stack([member.signature for member in members])

    def join(self, probe: DocumentSketch) -> list[int]:
        """Merge the block's components that match `probe` into the probe's component, and return their former ids.

        Candidates are checked in descending order of signature agreement, and skipped once their component is merged.
        """
        agreement = (self._signatures == probe.signature).sum(axis=1, dtype=np.int32)
        pending = np.flatnonzero(agreement >= self._minhash.min_agreement)
        pending = pending[np.argsort(-agreement[pending], kind="stable")]
        merged = []
        batch_size = 4
        while len(pending := pending[self._components[pending] != probe.component]):
            batch, pending, batch_size = (
                pending[:batch_size],
                pending[batch_size:],
                4 * batch_size,
            )
            is_match = self._minhash.confirm(
                probe.shingles, [self._members[index].shingles for index in batch]
            )
            for component in dict.fromkeys(self._components[batch[is_match]].tolist()):
                self._components[self._components == component] = probe.component
                merged.append(component)
        return merged

    def inner_links(self) -> list[tuple[int, int]]:
        """Return a minimal set of edges (a spanning forest) connecting the components that match within the block."""
        edges = []
        for index, member in enumerate(self._members[:-1]):
            component = int(self._components[index])
            edges += [
                (component, other)
                for other in self.join(member._replace(component=component))
            ]
        return edges
