import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tagtide.llm import queries, token_counts
from tagtide.llm.token_counts import (
    StateMaps,
    count_tokens,
    prefix_scan,
    with_token_counts,
)
from tagtide.llm.transducer import CountingTransducer
from tagtide.llm.vocabulary import read_tokenizer_definition
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def machine() -> CountingTransducer:
    return CountingTransducer(read_tokenizer_definition())


def assert_counts(transducer: CountingTransducer, texts: list[str]) -> None:
    assert count_tokens(transducer, pa.array(texts)).tolist() == list(
        map(len, reference_token_ids(texts))
    )


def test_counts_match_reference_for_random_edge_case_strings(machine):
    rng = random.Random(1)
    fragments = [
        *"''' stremvldSTRE1٣.#!\n\u0301\u00a0éİΣ漢😀",
        "the",
        "ing",
        "<|endoftext|>",
        "<|",
        "\u1100\u1161",
    ]
    assert_counts(
        machine,
        ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(1500)],
    )


def test_counts_match_reference_across_unicode_ranges(machine):
    code_points = [
        cp
        for cp in [*range(0x3100), *range(0x3100, 0x20000, 13)]
        if not 0xD800 <= cp < 0xE000
    ]
    assert_counts(machine, [f"a{chr(cp)}'s #{chr(cp)}" for cp in code_points])


def test_counts_non_synchronizing_texts_across_scans(machine, monkeypatch):
    monkeypatch.setattr(token_counts, "SCAN_CHUNKS", 8)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 100)
    long_word = "".join(filter(str.isalpha, random_text(1, 900)))
    assert_counts(
        machine,
        [
            "b" + "a" * 4000,
            "x" + "ha" * 1500,
            "?" + "!" * 3001,
            long_word,
            "",
            random_text(2, 900),
        ],
    )
    assert machine.transitions < 2000


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(1)
    maps = StateMaps(rng.integers(0, 3, (21, 3)), rng.integers(0, 9, (21, 3)))
    scanned = prefix_scan(maps)
    for start_state in range(3):
        state, count = start_state, 0
        for chunk in range(21):
            state, count = maps.exits[chunk, state], count + maps.counts[chunk, state]
            assert (
                scanned.exits[chunk, start_state],
                scanned.counts[chunk, start_state],
            ) == (state, count)


def test_counts_tokens_for_every_row_and_preserves_other_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, random_text(1, 30_000)),
    ]
    docs = documents(spark, rows).withColumns(
        {"N_TOKENS": lit("old"), "_result": lit("mine")}
    )
    counts = map(len, reference_token_ids(text for _, text in rows))
    assert_rows(
        with_token_counts(docs),
        [(*row, count, "mine") for row, count in zip(rows, counts, strict=True)],
    )
    assert_rows(with_token_counts(documents(spark, [])), [])


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_rows(
        with_token_counts(docs).select("n_tokens"),
        [(len(reference_token_ids(["a\ufffdb"])[0]),)],
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        with_token_counts(documents(spark, []), tokenizer_path("byte_bpe_50k.json"))


def test_query_matches_reference_tokenizer(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = zip(
        docs["doc_id"],
        docs["text"],
        map(len, reference_token_ids(docs["text"])),
        strict=True,
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in rows
    ]
    assert_rows(queries.token_counts(spark, small_dir), expected)
