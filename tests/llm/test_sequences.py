from collections import Counter
from itertools import batched, pairwise

import numpy as np
from pyspark.sql.functions import lit

from tagtide.llm.sequences import build_training_sequences
from tagtide.llm.token_files import read_token_files, write_token_files
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

END_ID, PAD_ID = 1, 70_000
COSTS = {32: 40, 64: 70, 128: 135}


def test_sequences_contain_all_document_chunks_followed_by_padding(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + seed % 7, random_text(seed, seed)) for seed in range(60)),
        *[(None, random_text(1))] * 2,
    ]
    write_token_files(documents(spark, rows), str(tmp_path / "ids"), END_ID, files=3)
    tokens_df = read_token_files(spark, str(tmp_path / "ids")).withColumn(
        "capacity", lit("x")
    )

    chunk_counts = Counter()
    for sequence in build_training_sequences(tokens_df, PAD_ID, COSTS).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert sequence.capacity == min(
            size for size in COSTS if size >= sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [PAD_ID] * (
            sequence.capacity - sequence.n_tokens
        )
        chunks = (
            tuple(ids[start:end])
            for start, end in pairwise([*sequence.offsets, sequence.n_tokens])
        )
        chunk_counts.update(zip(sequence.doc_ids, chunks, strict=True))

    encoded = zip(rows, reference_token_ids(text for _, text in rows), strict=True)
    assert chunk_counts == Counter(
        (doc_id, chunk)
        for (doc_id, _), ids in encoded
        for chunk in batched([*ids, END_ID], 128)
    )


def test_empty_input_returns_no_sequences(spark):
    tokens_df = frame(
        spark, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY", []
    )
    assert_rows(build_training_sequences(tokens_df, PAD_ID), [])
