"""A toxicity classifier trained on confirmed toxic and unlabelled texts, with no labelled negatives.

It minimizes the non-negative positive-unlabelled (PU) risk of Kiryo, Niu, du Plessis and Sugiyama (2017).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tagtide.llm import linear
from tagtide.llm.tasks import split_batches, sanitized_text
from tagtide.llm.words import normalized_word_spans

SHARD_ROWS = 8000
# Byte lengths of the word prefixes used as extra features, so that inflections of a word share weights.
STEM_BYTES = (4, 6)

# Likelihood-ratio statistic a feature must exceed to get a weight, per the Akaike information criterion.
_SIGNIFICANCE_THRESHOLD = 2.0


def word_features(texts: pa.Array) -> linear.SparseFeatures:
    """Build hashed features from each text's words and word prefixes, lowercased and without punctuation."""
    spans = normalized_word_spans(texts)
    words = spans.words()
    stems = [
        spans._replace(ends=spans.ends.clip(max=spans.starts + size)).words().hashes
        * size
        for size in STEM_BYTES
    ]
    return linear.build_hashed_features(
        np.tile(words.owners, 1 + len(stems)),
        np.hstack([words.hashes, *stems]),
        len(texts),
    )


def risk_slopes(margins: np.ndarray, confirmed: np.ndarray, prior: float) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each example's margin, using logistic loss.

    The negative-class risk is estimated as the loss on unlabelled texts minus the contribution of toxic texts,
    weighted by `prior`. An estimate below zero can only come from overfitting, so the step then raises it instead.
    """
    toxic_weights = prior * confirmed / confirmed.sum()
    unlabelled_weights = ~confirmed / (~confirmed).sum()
    probabilities = linear.sigmoid(margins)
    nontoxic_risk = (unlabelled_weights - toxic_weights) @ np.logaddexp(0, margins)
    nontoxic_gradient = (unlabelled_weights - toxic_weights) * probabilities
    return (
        -nontoxic_gradient
        if nontoxic_risk < 0
        else toxic_weights * (probabilities - 1) + nontoxic_gradient
    )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear bag-of-words toxicity classifier."""

    scorer: linear.LinearModel

    @classmethod
    def train(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        max_toxic_rows: int = 8000,
        max_unlabelled_rows: int = 24_000,
    ) -> "ToxicityClassifier":
        """Train on the `text` column of confirmed toxic documents and unlabelled documents.

        `prior` is the fraction of unlabelled documents that are toxic. The two row limits cap the training sample.
        If either input is empty, the result is a constant model that scores every text with words as `prior`.
        """
        if not 0 <= prior <= 1:
            raise ValueError("The prior must lie between 0 and 1")
        samples, n_rows = [], 0
        for docs, max_rows, confirmed in (
            (toxic, max_toxic_rows, True),
            (unlabelled, max_unlabelled_rows, False),
        ):
            n_docs = docs.count()
            examples = docs.select(sanitized_text(), lit(confirmed).alias("confirmed"))
            samples.append(linear.sample_examples(examples, n_docs, max_rows))
            n_rows += min(n_docs, max_rows)
        scorer = linear.fit_averaged(
            samples[0].union(samples[1]),
            partial(_train_shard, prior=prior),
            n_rows,
            SHARD_ROWS,
        )
        return cls(scorer or linear.LinearModel.constant(prior))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` score between 0 and 1, computed from the text alone.

        Null texts, empty texts and texts without words score 0. Rows are scored independently on their full text,
        including duplicates and null ids, with no shuffle.
        """
        return self.scorer.score(docs, word_features, "toxicity")


def _train_shard(shard: pa.Table, prior: float) -> linear.LinearModel | None:
    confirmed = shard["confirmed"].to_numpy()
    if confirmed.all() or not confirmed.any():
        return None
    batches = [
        (word_features(batch["text"]), np.asarray(batch["confirmed"]))
        for batch in split_batches(shard.to_batches())
    ]
    relevance = _compute_feature_relevance(batches)
    model = linear.fit_gradient_descent(
        linear.stack_features(
            _scale_features(features, relevance) for features, _ in batches
        ),
        partial(risk_slopes, confirmed=confirmed, prior=prior),
        start=prior,
        penalty=1e-4 / len(confirmed),
        steps=300,
    )
    return linear.LinearModel(model.weights * relevance, model.bias)


def _scale_features(
    features: linear.SparseFeatures, relevance: np.ndarray
) -> linear.SparseFeatures:
    values = features.values * relevance[features.columns]
    nonzero = np.flatnonzero(values)
    return linear.SparseFeatures(
        features.rows[nonzero],
        features.columns[nonzero],
        values[nonzero],
        features.n_rows,
    )


def _compute_feature_relevance(
    batches: list[tuple[linear.SparseFeatures, np.ndarray]],
) -> np.ndarray:
    """Score each feature from 0 to 1 by how significantly it is overrepresented in toxic texts (G-test).

    Scaling a feature by this score strengthens its regularization. Otherwise the model could memorize the
    few toxic examples through the many rare words and would not generalize.
    """
    total_counts, toxic_counts = np.zeros((2, linear.NUM_FEATURES))
    for features, confirmed in batches:
        np.add.at(total_counts, features.columns, 1.0)
        np.add.at(toxic_counts, features.columns[confirmed[features.rows]], 1.0)
    expected_toxic = total_counts * toxic_counts.sum() / max(1, total_counts.sum())
    cells = (
        (toxic_counts, expected_toxic),
        (total_counts - toxic_counts, total_counts - expected_toxic),
    )
    g_stat = 2 * sum(
        observed * np.log((observed + 1e-9) / (expected + 1e-9))
        for observed, expected in cells
    )
    return (toxic_counts > expected_toxic) * (
        1 - _SIGNIFICANCE_THRESHOLD / np.maximum(g_stat, _SIGNIFICANCE_THRESHOLD)
    ) ** 2
