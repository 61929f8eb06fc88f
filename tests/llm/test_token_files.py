import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tagtide.llm import bit_packing, queries, vocabulary
from tagtide.llm.bit_packing import TokenFile, TokenFileWriter, pack_bits, unpack_bits
from tagtide.llm.token_files import TokenStream, read_token_files, write_token_files
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_path,
)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_every_width(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 98), (1 << bits) - 1
    )
    packed = pack_bits(ids, bits)
    assert len(packed) == (99 * bits + 7) // 8
    assert unpack_bits(packed, bits, 99).tolist() == ids.tolist()


def test_pack_bits_is_lsb_first_and_rejects_out_of_range_ids():
    assert pack_bits(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8]), 3)


def test_reads_any_range_across_blocks(monkeypatch):
    monkeypatch.setattr(bit_packing, "BLOCK_IDS", 5)
    ids = np.arange(100, 130)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, bits=11)
    writer.add(pa.array([None, 4]), ids[:13], np.array([1, 12]))
    writer.add(pa.array([9]), ids[13:], np.array([17]))
    writer.finish()
    content = sink.getvalue()
    file = TokenFile(pa.BufferReader(content))
    assert (file.doc_ids.to_pylist(), file.bounds.tolist()) == (
        [None, 4, 9],
        [0, 1, 13, 30],
    )
    assert all(
        (file.read(start, end) == ids[start:end]).all()
        for end in range(31)
        for start in range(end + 1)
    )
    with pytest.raises(IndexError):
        file.read(0, 31)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_KNOWN_IDS", 500)
    vocabulary.encoder_for.cache_clear()
    encoder = vocabulary.encoder_for(
        vocabulary.read_tokenizer_definition(tokenizer_path(name))
    )
    texts = [
        random_text(1),
        random_text(1),
        *(text or "" for text in EDGE_CASE_TEXTS),
        random_text(2, 2000),
        random_text(1),
    ]
    for text, expected in zip(texts, reference_token_ids(texts, name), strict=True):
        ids, lengths = encoder.encode(pa.array([text, "", text]))
        assert (ids.tolist(), lengths.tolist()) == (
            expected * 2,
            [len(expected), 0, len(expected)],
        )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (7, random_text(1, 40_000)),
        (None, "no id"),
    ]
    rows += [(5, "a copy")] * 40
    docs = documents(spark, rows).withColumns({"source": lit("x"), "start": lit(1)})
    write_token_files(docs, str(tmp_path / "ids"), end_id=1, files=4)

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids_per_doc = [
        [*token_ids, 1] for token_ids in reference_token_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(
            rows, starts, ids_per_doc, strict=False
        )
    ]
    assert_rows(read_token_files(spark, str(tmp_path / "ids")), expected)

    stream = TokenStream(str(tmp_path / "ids"))
    all_ids = list(chain.from_iterable(ids_per_doc))
    assert stream.read(3, stream.n_tokens - 2).tolist() == all_ids[3:-2]
    files = list(tmp_path.glob("ids/*.tokens"))
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) < 2 * len(all_ids) + 2000
    )


def test_writes_empty_input_and_rejects_existing_directory(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"), end_id=1)
    assert rows_of(read_token_files(spark, str(tmp_path / "ids"))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path / "ids"), end_id=1)


def test_query_matches_reference_tokenizer(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    ids_per_doc = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in reference_token_ids(docs["text"])
    ]
    columns = (
        docs["doc_id"],
        accumulate(map(len, ids_per_doc), initial=0),
        map(len, ids_per_doc),
        map(zlib.crc32, ids_per_doc),
    )
    assert_rows(
        queries.stored_token_ids(spark, small_dir), list(zip(*columns, strict=False))
    )
