import random
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tagtide.llm import near_duplicates, queries
from tagtide.llm.components import connected_components
from tagtide.llm.minhash import MinHash
from tagtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tagtide.plans.checkpoints import checkpoint
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    replace_words,
    reference_components,
    words_of,
)


def shingles(text: str | None, shingle_size: int) -> set:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(candidates, 2)
        if 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    components = reference_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(doc_shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((599, leaf) for leaf in range(100, 600)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2
    expected = reference_components(range(1200), edges)
    result = connected_components(
        frame(spark, "a BIGINT, b BIGINT", [*edges, (None, 3)])
    )
    assert_rows(
        result.frame,
        [
            (node, component)
            for node, component in expected.items()
            if node != component
        ],
    )


def test_connected_components_cleans_up_intermediate_edge_tables(
    spark, tmp_path, monkeypatch
):
    dir_counter = count()
    monkeypatch.setattr(
        "tagtide.plans.checkpoints.scratch_folder",
        lambda *_: f"{tmp_path}/{next(dir_counter)}",
    )
    result = connected_components(spark.range(5).selectExpr("id", "id + 1"))
    assert next(dir_counter) > 1 and not list(tmp_path.iterdir())
    assert_rows(result.frame, [(node, 0) for node in range(1, 6)])


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash, texts = MinHash(shingle_words=1), []
    for pair in range(400):
        words = [f"w{pair}-{i}" for i in range(100)]
        texts += [" ".join(words[:90]), " ".join(words[10:])]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    matches = signatures[::2] == signatures[1::2]
    shared_bands = matches.reshape(400, minhash.bands, minhash.band_rows).all(axis=2)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.sum(axis=1).std() == pytest.approx(
        np.sqrt(minhash.length * 0.8 * 0.2), rel=0.15
    )
    assert shared_bands.mean() == pytest.approx(0.8**6, abs=0.02)
    assert (
        shared_bands.any(axis=1).all()
        and (matches.sum(axis=1) >= minhash.min_agreement).all()
    )
    assert (signatures[0] == signatures[2:]).mean() < 0.01


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(
    salting_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 40_000)
    rng = random.Random(1)
    base = random_text(1, 200)
    texts = []
    # The texts in each pair match only each other, but nearly all their LSH buckets start with an earlier, non-matching text.
    for i in range(150):
        dissimilar_text = replace_words(base, range(i % 9, 200, 16), f"far{i}-")
        texts += [
            dissimilar_text,
            replace_words(dissimilar_text, rng.sample(range(200), 10), f"twin{i}-"),
        ]
    texts += [
        replace_words(base, rng.sample(range(200), i % 14), f"near{i}-")
        for i in range(150)
    ]
    boundary_cases = [
        "a b c d e f",
        "A b c d E",
        "p q r s t",
        "p q r s",
        "É x",
        "é x",
        "ONE",
    ]
    texts = (
        [base] * 200
        + texts
        + EDGE_CASE_TEXTS * 2
        + boundary_cases
        + [random_text(2, 20_000), random_text(2, 19_000)]
    )
    rows = [
        *enumerate(texts, -5),
        (None, base),
        (0, base),
        (0, random_text(3)),
        (9000, random_text(3)),
    ]
    docs = documents(salting_spark, rows).withColumns(
        {"first": lit("x"), "kept": lit("y")}
    )
    assert_rows(
        near_duplicate_groups(docs, MinHash(shingle_words=2)),
        brute_force_groups(rows, 2),
    )


def test_finds_duplicate_pair_when_neither_matches_first_bucket_member(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 5000)
    minhash = MinHash(shingle_words=1, bands=1, band_rows=1)
    shared_words = [f"c{i}" for i in range(60)]
    texts = [
        " ".join([*shared_words, *(f"{pair}-{i}" for i in range(end))])
        for pair in range(40)
        for end in (20, 21)
    ]
    signatures = minhash.signatures(
        minhash.shingle_sets(pa.array([" ".join(shared_words), *texts]))
    )
    rows = [
        row
        for row, signature in zip(enumerate(texts), signatures[1:], strict=True)
        if signature == signatures[0]
    ]
    expected = brute_force_groups(rows, 1)
    assert 20 < sum(kept for *_, kept in expected) < len(rows) - 20
    assert_rows(near_duplicate_groups(documents(spark, rows), minhash), expected)


def test_shingle_join_spreads_skewed_doc_id_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 16_000, 1, 16).selectExpr(
        "id AS meeting", "if(id % 10 = 0, id, 7L) AS doc_id"
    )
    joined_df = near_duplicates._with_shingle_sets(
        skewed_df, checkpoint(session.range(16_000).toDF("doc_id"))
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 16_000 / 3


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, random_text(1)),
        (1, replace_words(random_text(1), [9])),
        (3, random_text(2)),
        (3, random_text(2)),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, [*rows, (None, random_text(1))]).withColumns(
        {"node": lit("x"), "_row": lit("y")}
    )
    deduplicated_df = drop_near_duplicates(
        docs.select("node", "text", "doc_id", "_row")
    )
    assert_rows(
        deduplicated_df,
        [
            ("x", text, doc_id, "y")
            for doc_id, text in [*rows[1:3], *rows[4:], (None, random_text(1))]
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(near_duplicate_groups(documents(spark, [])), [])


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, small_dir), brute_force_groups(rows, 2)
    )
