from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tagtide.plans.checkpoints import write_table
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpus import reference_token_ids, random_text, replace_words

ITEM = random_text(1000, 25)
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "clean_text",
    "n_words",
    "contaminated",
    "item_id",
    "first",
)


def write_tables(spark: SparkSession, output_dir: Path, rows: list[tuple]) -> str:
    docs = frame(spark, "doc_id BIGINT, text STRING", rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    docs.coalesce(2).write.parquet(str(output_dir / "documents.parquet"))
    frame(spark, "item_id BIGINT, text STRING", [(1, ITEM)]).write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        *((seed, random_text(seed)) for seed in range(150)),
        (None, random_text(150)),
        (151, random_text(151, 9000)),
    ]
    spam_texts = [
        " ".join(f"{word}!" for word in random_text(seed).upper().split())
        for seed in range(310, 330)
    ]
    removed_by_stage = {
        "quality_rules": [
            (300, None),
            (301, ""),
            (302, "too short."),
            (303, " | ".join(random_text(303).split())),
        ],
        "quality_classifier": list(enumerate(spam_texts, 310)),
        "near_dedup": [
            (400, random_text(1)),
            (401, replace_words(random_text(2), [60])),
            clean_rows[3],
        ],
        "decontamination": [
            (500, f"{random_text(500)} {replace_words(ITEM, [7, 15])}")
        ],
    }
    rows = [
        *clean_rows,
        (200, f"Home | Shop | Help\n{random_text(200)}"),
        *(row for stage_rows in removed_by_stage.values() for row in stage_rows),
    ]
    input_dir = write_tables(spark, tmp_path, rows)
    rows[len(clean_rows)] = (200, random_text(200))

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, input_dir)).frame
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert_rows(
            docs,
            [(doc_id, text, len(text), *CONFLICTING_COLUMNS) for doc_id, text in rows],
        )

    token_totals_df = (
        corpus_pipeline.packing(spark, docs, input_dir)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    ids_per_doc = reference_token_ids(text for _, text in rows)
    assert_rows(
        token_totals_df,
        [
            (doc_id, len(token_ids) + 1)
            for (doc_id, _), token_ids in zip(rows, ids_per_doc, strict=True)
        ],
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])), [])
