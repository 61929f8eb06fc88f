import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tagtide.llm import queries
from tagtide.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
)
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, replace_words

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def overlap_at_some_alignment(text: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(text)):
        matches = [
            0 <= shift + i < len(text) and text[shift + i] == word
            for i, word in enumerate(item)
        ]
        if any(sum(matches[start : start + 13]) >= 11 for start in range(len(item))):
            return True
    return False


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("1111111",))
    with pytest.raises(ValueError, match="ends with 1"):
        SpacedSeeds(masks=("110",))


def test_overlaps_match_brute_force_alignment(salting_spark):
    rng = random.Random(1)
    items = [rng.choices("abcde", k=rng.randint(11, 22)) for _ in range(8)]
    texts = []
    for _ in range(250):
        passage = [word if rng.random() < 0.72 else "x" for word in rng.choice(items)][
            rng.randint(0, 3) :
        ]
        texts.append(
            [
                *rng.choices("abcde", k=rng.randint(0, 9)),
                *passage,
                *["y"] * rng.randint(0, 2),
            ]
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlap_at_some_alignment(text, item)
    ]
    assert 40 < len(expected) < 200
    benchmark = frame(salting_spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    overlaps = find_benchmark_overlaps(
        documents(salting_spark, enumerate(map(" ".join, texts))), benchmark
    )
    assert_rows(overlaps.select("doc_id", "item_id"), expected)


def test_flags_each_row_based_on_its_own_text(spark):
    item = random_text(1, 30)
    short_item = "Which of these eight words is the longest?"
    benchmark = frame(
        spark,
        ITEM_SCHEMA,
        [
            (4, item),
            (3, item),
            (3, item),
            (None, short_item),
            (5, "one"),
            (6, None),
            (7, ""),
        ],
    )
    contaminated = [
        (
            20,
            f"{random_text(2, 40_000)} {item.upper().replace('.', ' …')}",
            3,
            40_000,
            40_030,
        ),
        (
            None,
            f"{random_text(3, 10)} {replace_words(item, range(3, 30, 5))} {random_text(4)}",
            3,
            10,
            38,
        ),
        *[(21, short_item, None, 0, 8)] * 2,
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(5)),
        (21, replace_words(short_item, [7])),
        (22, replace_words(item, range(0, 30, 3))),
    ]
    docs = documents(spark, [row[:2] for row in contaminated] + clean).withColumns(
        {"_key": lit(1), "item_id": lit("x")}
    )
    result = flag_contaminated(docs, benchmark)
    assert_rows(
        result.select(
            "doc_id", "text", "item_id", "first_word", "end_word", "contaminated"
        ),
        [(*row, True) for row in contaminated]
        + [(*row, None, None, None, False) for row in clean],
    )


def test_empty_tables_flag_nothing(spark):
    docs = documents(spark, [(1, random_text(1))])
    benchmark = frame(spark, ITEM_SCHEMA, [(1, random_text(1))])
    assert_rows(
        flag_contaminated(docs, frame(spark, ITEM_SCHEMA, [])).select("contaminated"),
        [(False,)],
    )
    assert_rows(flag_contaminated(documents(spark, []), benchmark), [])


def test_query_flags_only_documents_containing_a_benchmark_item(spark, data_dir):
    docs, items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    for row in docs + items:
        row["plain"] = " ".join(re.findall(r"\w+", row["text"].lower()))
    expected = [
        (doc["doc_id"], any(item["plain"] in doc["plain"] for item in items))
        for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.contaminated_documents(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
