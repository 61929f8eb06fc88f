"""Load tokenizer definitions and encode text with the `tokenizers` library."""

import json
import os
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagtide.llm.int_table import IntHashTable
from tagtide.llm.words import segment_positions, segment_sums, word_spans

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# The word pattern and normalizers expected in a word-level tokenizer definition.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Words and token ids a worker caches before clearing the cache (about 130 MB).
MAX_KNOWN_WORDS = 1_900_000
MAX_KNOWN_IDS = 1 << 24


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the word-level tokenizer in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def is_word_level(definition: str) -> bool:
    """Return whether a tokenizer lowercases, drops whitespace and applies plain BPE with an end-of-word suffix."""
    config = json.loads(definition)
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return bool(
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]
        == {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and all(map(_is_standalone_token, config["added_tokens"]))
    )


def _is_standalone_token(token: dict) -> bool:
    return token["content"].split() == [token["content"]] and not (
        token["normalized"] or token["single_word"]
    )


class Encoder:
    """Encodes full texts with the `tokenizers` library, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(Encoder):
    """Caches token ids per word, since a word-level tokenizer encodes each word independently of its context."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._known = IntHashTable()
        self._ids = np.empty(MAX_KNOWN_IDS, np.uint32)
        self._used = 0
        (self._separator,), _ = self._encode_each(["\0"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spans = word_spans(texts)
        if self._known.size > MAX_KNOWN_WORDS or self._used > MAX_KNOWN_IDS:
            self._known, self._used = IntHashTable(), 0
        keys = (spans.words().hashes >> 1).view(np.int64)
        entries = self._known.get(keys)
        missing = np.flatnonzero(entries < 0)
        new_keys, first_idx, inverse = np.unique(
            keys[missing], return_index=True, return_inverse=True
        )
        bounds = zip(
            spans.starts[missing[first_idx]].tolist(),
            spans.ends[missing[first_idx]].tolist(),
            strict=True,
        )
        entries[missing] = self._learn(
            new_keys, [spans.data[start:end].decode() for start, end in bounds]
        )[inverse]
        lengths = entries & 0xFFFFFFFF
        ids = self._ids.take(
            np.repeat(entries >> 32, lengths) + segment_positions(lengths)
        )
        return ids, segment_sums(lengths, spans.counts)

    def _learn(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        """Encode and cache new words. Return entries packing the buffer offset (high 32 bits) and token count (low)."""
        ids, lengths = self._encode_words(words)
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        entries = (self._used + np.cumsum(lengths) - lengths) << 32 | lengths
        self._known.put(keys, entries)
        self._used += len(ids)
        return entries

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in NUL-delimited batches to reduce per-call overhead.

        Falls back to encoding words individually if any of them contains the separator token.
        """
        ids, _ = self._encode_each(
            [" \0 ".join([*batch, ""]) for batch in batched(words, 256)]
        )
        separator_indices = np.flatnonzero(ids == self._separator)
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder, cached across tasks. Tokenizer parallelism defaults to off as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition) if is_word_level(definition) else Encoder(definition)
