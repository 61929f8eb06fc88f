import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.int_table import IntHashTable
from tagtide.llm.tasks import slice_by_bytes
from tagtide.llm.words import normalized_word_hashes, split_words
from tests.llm.corpus import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é \n\t", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes.tolist(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_chunk_order():
    assert (
        len(set(split_words(pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"])).hashes))
        == 2
    )


def test_windows_respect_text_boundaries_and_hash_only_selected_offsets():
    starts, hashes = split_words(pa.array(["a b c", "d", "a x c b"])).windows([0, 2])
    assert starts.tolist() == [0, 4, 5]
    assert hashes[0] == hashes[1] != hashes[2]


def test_normalized_hashes_ignore_case_and_punctuation():
    words = normalized_word_hashes(pa.array(["“Été, c’est—ÇA!”", "été c est ça"]))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * length for length in (3, 0, 50, 2, 2, 2, 0)])
    assert [
        text for batch_slice in slice_by_bytes(texts, 8) for text in texts[batch_slice]
    ] == list(texts)
    assert len(slice_by_bytes(texts, 8)) > 2 and slice_by_bytes(texts[:0]) == []


def test_hash_table_preserves_entries_on_resize():
    table = IntHashTable()
    keys = np.arange(200_000) << 21
    for batch in np.array_split(keys, 7):
        table.put(batch, batch + 1)
    assert (table.get(keys) == keys + 1).all() and (table.get(keys + 5) == -1).all()
