"""Compute exact token counts with a finite-state transducer, without materializing tokens.

Text is split into short chunks that are processed in parallel. Each chunk yields a state map from its possible entry
states to the exit state and the number of tokens emitted. A parallel prefix scan composes the maps to give the
cumulative token count at the end of every chunk.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.llm.tasks import with_text_columns
from tagtide.llm.transducer import CountingTransducer
from tagtide.llm.vocabulary import is_word_level, read_tokenizer_definition

CHUNK_CHARS = 128
# Chunks per scan. Longer texts take several scans, each resuming from the previous scan's final state.
SCAN_CHUNKS = 1 << 13
# Compiled transitions a worker caches before clearing the cache (about 120 MB).
MAX_TRANSITIONS = 900_000

_GUESS_CHARS = 12


def with_token_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the number of ids `tokenizers` produces for the full text without adding special tokens.

    A special token that appears literally in the text counts as one. Null, empty and blank texts have 0 tokens.
    Rows are counted independently, including duplicates and null ids, with no shuffle. Requires a word-level
    BPE tokenizer.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    if not is_word_level(definition):
        raise ValueError(
            "Only a lower-casing BPE tokenizer with word ends can be compiled to a transducer"
        )
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    return with_text_columns(
        docs,
        lambda texts: {
            "n_tokens": count_tokens(_get_transducer(definition_bc.value), texts)
        },
        "n_tokens BIGINT",
        size=CHUNK_CHARS * SCAN_CHUNKS * 7 // 8,
    )


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(definition)


def count_tokens(transducer: CountingTransducer, texts: pa.Array) -> np.ndarray:
    """Count the tokens in each text. Texts are space-padded to whole chunks, which also terminates their last word."""
    prepared, special_counts = zip(
        *map(transducer.prepare, texts.to_pylist()), strict=True
    )
    chunk_counts = [len(text) // CHUNK_CHARS + 1 for text in prepared]
    stream = "".join(
        text.ljust(count * CHUNK_CHARS)
        for text, count in zip(prepared, chunk_counts, strict=True)
    )

    state = 0
    running_totals = [np.zeros(1, np.int64)]
    scan_chars = CHUNK_CHARS * SCAN_CHUNKS
    for start in range(0, len(stream), scan_chars):
        if transducer.transitions > MAX_TRANSITIONS:
            state = transducer.forget(state)
        chunks = transducer.symbols(stream[start : start + scan_chars]).reshape(
            -1, CHUNK_CHARS
        )
        state_maps, final_states = build_state_maps(transducer, chunks, state)
        exits, counts = prefix_scan(state_maps)
        state = final_states[exits[-1, 0]]
        running_totals.append(running_totals[-1][-1] + counts[:, 0])
    return (
        np.diff(np.concatenate(running_totals)[np.cumsum([0, *chunk_counts])])
        + special_counts
    )


class StateMaps(NamedTuple):
    """The next chunk's entry slot and the emitted token count, both indexed by (chunk, entry state slot)."""

    exits: np.ndarray
    counts: np.ndarray


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[StateMaps, np.ndarray]:
    """Return the state map of every chunk and the states for the last chunk's exit slots.

    Maps are partial. Each starts with an entry state predicted from the last characters of the previous chunk,
    then adds every other exit state of that chunk's map. This guarantees that adjacent maps can be composed.
    """
    predicted_states, _ = transducer.run(
        np.zeros(len(chunks), np.int64), chunks[:, -_GUESS_CHARS:]
    )
    entry_states = np.append(initial_state, predicted_states)[:, None]
    exits, counts = np.zeros((2, len(chunks), 1), np.int64)
    rows = np.arange(len(chunks))
    slots = np.zeros(len(chunks), np.int64)
    while len(rows):
        exit_states, counts[rows, slots] = transducer.run(
            entry_states[rows, slots], chunks[rows]
        )
        matches = entry_states[rows + 1] == exit_states[:, None]
        is_new = ~matches.any(axis=1)
        next_slots = np.where(
            is_new, (entry_states[rows + 1] >= 0).sum(axis=1), matches.argmax(axis=1)
        )
        if next_slots.max() == entry_states.shape[1]:
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
            exits, counts = np.pad([exits, counts], ((0, 0), (0, 0), (0, 1)))
        entry_states[rows + 1, next_slots], exits[rows, slots] = exit_states, next_slots
        is_pending = is_new & (rows + 1 < len(chunks))
        rows = rows[is_pending] + 1
        slots = next_slots[is_pending]
    return StateMaps(exits, counts), entry_states[-1]


def prefix_scan(state_maps: StateMaps) -> StateMaps:
    """Compose the state maps with an inclusive prefix scan, doubling the stride at each step."""
    exits = state_maps.exits.copy()
    counts = state_maps.counts.copy()
    stride = 1
    while stride < len(exits):
        entry_slots = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entry_slots, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entry_slots, axis=1)
        stride *= 2
    return StateMaps(exits, counts)
