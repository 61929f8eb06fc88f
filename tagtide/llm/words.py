"""Vectorized tokenization and word hashing on flat NumPy arrays, avoiding per-word Python loops in tasks."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Non-ASCII whitespace and punctuation: Latin-1 marks, the General Punctuation block and ideographic marks.
_UNICODE_PUNCTUATION = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)


def make_translation_table(from_chars: str = "", to_chars: str = "") -> bytes:
    """Build a byte translation table that maps ASCII whitespace to spaces and `from_chars` to `to_chars`."""
    return bytes.maketrans(
        f"\t\n\v\f\r{from_chars}".encode("latin-1"),
        f"     {to_chars}".encode("latin-1"),
    )


PRESERVE_CASE = make_translation_table()
ASCII_LOWER = make_translation_table(string.ascii_uppercase, string.ascii_lowercase)
_NO_PUNCTUATION = make_translation_table(
    string.punctuation, " " * len(string.punctuation)
)


class WordHashes(NamedTuple):
    """64-bit word hashes for a batch of texts, concatenated in order, with the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def windows(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window that fits within a single text.

        Each hash covers the words at `offsets`, which must be in ascending order.
        """
        num_windows = max(0, len(self.hashes) - offsets[-1])
        window_hashes = np.zeros(num_windows, np.uint64)
        for offset in offsets:
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += self.hashes[offset : offset + num_windows]
        text_indices = self.owners
        starts = np.flatnonzero(
            text_indices[:num_windows] == text_indices[offsets[-1] :]
        )
        return starts, mix64(window_hashes[starts])

    def in_repeated_window(self, length: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of size `length` that repeats within the same text."""
        starts, hashes = self.windows(range(length))
        codes = (
            pa.array(salted_hash(hashes, self.owners[starts]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        repeated_starts = starts[np.bincount(codes)[codes] > 1]
        mask = np.zeros(len(self.hashes), bool)
        for offset in range(length):
            mask[repeated_starts + offset] = True
        return mask


class WordSpans(NamedTuple):
    """A buffer of concatenated texts, with each word's start and end byte offsets and each text's word count."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def words(self) -> WordHashes:
        """Hash each word in 8-byte chunks, salting each chunk with its distance from the end of the word."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * segment_positions(
            chunk_counts
        )
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).view(
            np.uint64
        )
        values = eight_byte_windows(self.data)[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return WordHashes(
            segment_sums(salted_hash(values, remaining_bytes), chunk_counts),
            self.counts,
        )


def word_spans(texts: pa.Array, table: bytes = PRESERVE_CASE) -> WordSpans:
    """Apply a byte translation table to the texts and return the spans of their space-delimited words."""
    raw = texts.cast(pa.large_binary())
    data = b" ".join([b"", *raw.to_pylist(), b" " * 8]).translate(table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
    bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    text_ends = np.cumsum(pc.binary_length(raw).to_numpy() + 1)
    return WordSpans(
        data,
        bounds[::2],
        bounds[1::2],
        np.diff(np.searchsorted(bounds[::2], text_ends), prepend=0),
    )


def split_words(texts: pa.Array, table: bytes = PRESERVE_CASE) -> WordHashes:
    """Apply a byte translation table, split on ASCII whitespace and return the word hashes."""
    return word_spans(texts, table).words()


def normalized_word_spans(texts: pa.Array) -> WordSpans:
    """Return the word spans of the lowercased texts, treating punctuation as whitespace."""
    return word_spans(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        _NO_PUNCTUATION,
    )


def normalized_word_hashes(texts: pa.Array) -> WordHashes:
    """Hash the words found by `normalized_word_spans`."""
    return normalized_word_spans(texts).words()


def count_bytes(texts: pa.Array, *byte_sets: bytes) -> list[np.ndarray]:
    """Count the matching bytes in each text, returning one array of counts per byte set."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [
        np.array(
            [len(text) - len(text.translate(None, chars)) for text in raw], np.int64
        )
        for chars in byte_sets
    ]


def eight_byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each value with its small integer salt. Equal (value, salt) pairs produce equal hashes."""
    return mix64(values + salts.astype(np.uint64, copy=False) * _HASH_MULTIPLIER)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of an integer or boolean array. Segments may be empty."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=prefix_sums[:1])
