import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, lit

from tagtide.llm import linear, queries
from tagtide.llm.quality_model import ABSTAIN, BAD, GOOD, LabelModel, QualityClassifier
from tagtide.llm.toxicity import ToxicityClassifier, risk_slopes
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, random_text(1)),
    (20, random_text(1)),
    (20, random_text(1)),
    (21, random_text(2, 30_000)),
]


def test_expectation_maximization_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, GOOD, BAD)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.posterior(np.array([[GOOD, ABSTAIN, ABSTAIN, BAD, BAD]])) > 0.9


def test_label_model_detects_low_quality_flagged_by_minority_of_labellers():
    votes = np.array([[GOOD] * 7, [BAD] * 3 + [GOOD] * 4, [GOOD] * 5 + [BAD] * 2] * 2)
    # One noisy labeller votes BAD on 10% of documents regardless of their quality.
    votes[3:, 4] = BAD
    posterior = LabelModel.fit(
        votes, np.array([7200, 630, 450, 800, 70, 50])
    ).posterior(votes)
    assert (posterior > 0.5).tolist() == [True, False, False] * 2


def test_quality_scores_agree_with_unseen_labels(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        scores.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.05


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, [(seed, random_text(seed, 12 + seed)) for seed in range(200)]
    )
    assert QualityClassifier.train(docs).score(docs).where("kept").count() == 200


def test_every_edge_case_row_gets_a_quality_score(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"kept": lit("old"), "pattern": lit("x"), "shard": lit("y")}
    )
    scored = QualityClassifier.train(docs).score(docs).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.quality_score <= 1 and row.shard == "y" for row in scored
    )
    assert {row.quality_score for row in scored if not (row.text or "").strip()} == {
        0.0
    }
    assert (
        len(
            {
                row.quality_score
                for row in scored
                if row.text == random_text(1) and row.kept
            }
        )
        == 1
    )


def test_empty_training_set_gives_constant_scores(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, random_text(1))])
    quality = QualityClassifier.train(empty_docs)
    toxicity = ToxicityClassifier.train(empty_docs, docs, prior=0.25)
    assert_rows(
        toxicity.score(quality.score(docs)).select("quality_score", "toxicity"),
        [(0.5, 0.25)],
    )
    assert_rows(toxicity.score(quality.score(empty_docs)), [])


def test_training_respects_row_limit_and_deduplicates_texts(spark):
    texts = spark.range(3000).selectExpr("if(id % 3 = 0, 'copy', string(id)) AS text")

    def count_rows(shard: pa.Table) -> linear.LinearModel:
        assert len(shard["text"].unique()) == len(shard) <= 50
        return linear.LinearModel(
            np.zeros(linear.NUM_FEATURES, np.float32), float(len(shard))
        )

    assert (
        linear.fit_averaged(
            linear.sample_examples(texts, 1000, 1000),
            count_rows,
            max_rows=200,
            shard_rows=50,
        ).bias
        == 50
    )


def test_risk_gradients_match_finite_differences_with_non_negative_correction():
    is_positive = np.array([True, True, False, False, False])
    prior = 0.3

    def compute_risk_terms(margins: np.ndarray) -> np.ndarray:
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        negative_class_risk = (
            negative_loss[~is_positive].mean()
            - prior * negative_loss[is_positive].mean()
        )
        return np.array(
            [prior * positive_loss[is_positive].mean(), negative_class_risk]
        )

    for margins, signs in ([0.5, -1, 2, -1, 0], [1, 1]), (
        [9.0, 8, -5, -6, -7],
        [0, -1],
    ):
        margins = np.array(margins)
        expected = [
            (compute_risk_terms(margins + 1e-6 * unit) - compute_risk_terms(margins))
            @ signs
            / 1e-6
            for unit in np.eye(5)
        ]
        assert (compute_risk_terms(margins)[1] < 0) == (signs[0] == 0)
        assert risk_slopes(margins, is_positive, prior) == pytest.approx(
            expected, abs=1e-5
        )


def toxic_text(seed: int) -> str:
    """Generate text with a few nonsense words as placeholders for insults."""
    return " ".join(
        [
            random_text(seed, 60),
            *random.Random(seed).choices(["grobble", "Snarf!", "blerg", "zonk,"], k=3),
        ]
    )


def test_detects_toxic_texts_in_unlabelled_and_held_out_data(spark):
    unlabelled = [
        (seed, toxic_text(seed) if seed % 5 == 0 else random_text(seed, 60))
        for seed in range(100, 600)
    ]
    toxic = documents(
        spark, [(None, None), *((seed, toxic_text(seed)) for seed in range(60))]
    )
    model = ToxicityClassifier.train(
        toxic, documents(spark, unlabelled + EDGE_CASE_ROWS), prior=0.2
    )
    held_out = [
        (seed, toxic_text(seed) if seed % 5 == 0 else random_text(seed, 60))
        for seed in range(600, 700)
    ]
    docs = documents(spark, unlabelled + held_out + EDGE_CASE_ROWS).withColumn(
        "toxicity", lit("old")
    )
    scored = model.score(docs).collect()
    assert len(scored) == 600 + len(EDGE_CASE_ROWS) and all(
        0 <= row.toxicity <= 1 for row in scored
    )
    assert sorted(row.doc_id for row in scored if row.toxicity >= 0.5) == list(
        range(100, 700, 5)
    )


def test_toxicity_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = {
        doc_id: rest
        for doc_id, *rest in rows_of(queries.toxicity_scores(spark, data_dir))
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    held_out = [row for row in labels if scores[row["doc_id"]][0]]
    assert (
        np.mean([scores[row["doc_id"]][2] == row["toxic"] for row in held_out]) > 0.95
    )

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        [(doc_id, *rest) for doc_id, rest in scores.items()],
    )
