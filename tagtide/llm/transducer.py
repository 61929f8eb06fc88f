"""A word-level BPE tokenizer expressed as a deterministic transducer whose transitions output token counts.

A state consists of the current word's character class and the suffix whose tokenization still depends on later input.
The state space is too large to enumerate, so transitions are compiled lazily and cached in a flat hash table.
"""

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise, repeat
from sys import intern

import numpy as np
from tokenizers import Tokenizer, normalizers

from tagtide.llm.int_table import IntHashTable

# Contractions that the word pattern splits off, and the prefixes of the two-letter ones.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CONTRACTION_PREFIXES = ("'r", "'v", "'l")

# A state name is one of these character classes followed by the pending bytes.
SPACE, LETTER, DIGIT, SIGN, APOSTROPHE = " ", "a", "0", "#", "'"

_SYMBOL_BITS, _COUNT_BITS = 21, 16
_NO_MERGE = 1 << 30


class _BpeMerges:
    """Applies BPE merges to count the tokens in partial and complete words."""

    def __init__(self, model: dict):
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {
            tuple(map(intern, pair)): rank for rank, pair in enumerate(pairs)
        }
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._token_starts = {
            token[:length] for token in tokens for length in range(1, len(token) + 1)
        }
        self._boundaries = lru_cache(1 << 15)(self._boundaries)
        self.finish = lru_cache(1 << 12)(self.finish)

    def settle(self, pending: str) -> tuple[int, str]:
        """Return the number of leading tokens that later input cannot change, and the remaining bytes.

        The token covering the last byte must start where the remaining suffix is a prefix of some token, and the
        bytes before a token boundary merge independently. Boundaries shared by all such candidates are final.
        """
        common_mask = -1
        for start in range(len(pending)):
            if pending[start:] in self._token_starts:
                common_mask &= self._boundaries(pending[:start])
                if not common_mask:
                    break
        return (
            (common_mask.bit_count(), pending[common_mask.bit_length() :])
            if common_mask > 0
            else (0, pending)
        )

    def finish(self, pending: str) -> int:
        """Return the token count of the pending bytes at the end of a word."""
        return (
            len(self._merged([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _boundaries(self, text: str) -> int:
        """Return a bitmask marking the last byte of each token."""
        mask = end = 0
        for token in self._merged(list(text)):
            end += len(token)
            mask |= 1 << (end - 1)
        return mask

    def _merged(self, tokens: list[str]) -> list[str]:
        while len(tokens) > 1:
            ranks = list(map(self._ranks.get, pairwise(tokens), repeat(_NO_MERGE)))
            best_rank = min(ranks)
            if best_rank == _NO_MERGE:
                break
            index = ranks.index(best_rank)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        return tokens


class CountingTransducer:
    """Counts tokens, consuming one character per transition. Whitespace always resets to state 0 (between words)."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        # The library only normalizes and classifies single characters, so it needs no vocabulary.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalize = tokenizer.normalizer.normalize_str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = _BpeMerges(config["model"])
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_tokens = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        )
        self._symbol_of = np.full(0x110000, -1, np.int32)
        self._symbols: dict[str, int] = {}
        self._readings: list[list[tuple[str, str]]] = []
        self._state_names = [SPACE]
        self.forget()

    @property
    def transitions(self) -> int:
        """The number of compiled transitions."""
        return self._table.size

    def forget(self, state: int = 0) -> int:
        """Clear the transition cache and return the new id of `state`."""
        name = self._state_names[state]
        self._table, self._state_names, self._states = (
            IntHashTable(),
            [SPACE],
            {SPACE: 0},
        )
        return self._state(name)

    def prepare(self, text: str) -> tuple[str, int]:
        """Replace special tokens with spaces and normalize to NFC. Return the text and the special token count."""
        text, n_special = self._added_tokens.subn(" ", text)
        return (
            text
            if unicodedata.is_normalized("NFC", text)
            else normalizers.NFC().normalize_str(text)
        ), n_special

    def symbols(self, text: str) -> np.ndarray:
        """Map a prepared text to input symbols. Characters with the same normalized form share a symbol."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        symbols = self._symbol_of.take(code_points)
        unmapped = np.unique(code_points[symbols < 0]).tolist()
        for code_point in unmapped:
            normalized = self._normalize(chr(code_point))
            if normalized not in self._symbols:
                self._symbols[normalized] = len(self._readings)
                self._readings.append(
                    [self._reading(character) for character in normalized]
                )
            self._symbol_of[code_point] = self._symbols[normalized]
        return self._symbol_of.take(code_points) if unmapped else symbols

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all chunks in lockstep, each from its own state. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            transitions = self._table.get(keys)
            missing = np.flatnonzero(transitions < 0)
            if len(missing):
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                compiled = np.fromiter(
                    map(self._compile, new_keys.tolist()), np.int64, len(new_keys)
                )
                self._table.put(new_keys, compiled)
                transitions[missing] = compiled[inverse]
            states = transitions >> _COUNT_BITS
            counts += transitions & ((1 << _COUNT_BITS) - 1)
        return states, counts

    def _reading(self, character: str) -> tuple[str, str]:
        """Return a character's class and bytes using the tokenizer, whose Unicode tables may differ from Python's."""
        pre_tokens = self._cut(character)
        if not pre_tokens:
            return SPACE, ""
        if len(self._cut("a" + character)) == 1:
            return LETTER, pre_tokens[0][0]
        return (SIGN if len(self._cut("#" + character)) == 1 else DIGIT), pre_tokens[0][
            0
        ]

    def _state(self, name: str) -> int:
        state_id = self._states.setdefault(name, len(self._state_names))
        if state_id == len(self._state_names):
            self._state_names.append(name)
        return state_id

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        name, n_tokens = self._state_names[state], 0
        for char_class, char_bytes in self._readings[symbol]:
            name, n_emitted = self._step(name[0], name[1:], char_class, char_bytes)
            n_tokens += n_emitted
        return self._state(name) << _COUNT_BITS | n_tokens

    def _step(
        self, word_class: str, pending: str, char_class: str, char_bytes: str
    ) -> tuple[str, int]:
        n_emitted = 0
        if word_class == APOSTROPHE:
            if pending + char_bytes in CONTRACTIONS:
                return SPACE, self._merges.finish(pending + char_bytes)
            if char_bytes and pending + char_bytes in CONTRACTION_PREFIXES:
                return APOSTROPHE + pending + char_bytes, 0
            if pending == "'":
                word_class = SIGN
            else:
                word_class = LETTER
                pending = pending[1:]
                n_emitted = self._merges.finish("'")
        if char_class != word_class or char_class == DIGIT:
            pending, n_emitted = "", n_emitted + self._merges.finish(pending)
            if char_bytes == "'":
                return APOSTROPHE + char_bytes, n_emitted
        n_finalized, pending = self._merges.settle(pending + char_bytes)
        return char_class + pending, n_emitted + n_finalized
