"""A weakly supervised quality classifier that needs no labeled data.

Heuristic labeling functions vote on every document. Expectation-maximization estimates their accuracies from their
agreement, and the posterior given a document's votes is the training target for a linear scorer on hashed features.
"""

import string
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.llm import linear
from tagtide.llm.line_rules import REPEAT_WINDOW, SYMBOLS
from tagtide.llm.tasks import split_batches, sanitized_text, with_text_columns
from tagtide.llm.words import (
    ASCII_LOWER,
    count_bytes,
    salted_hash,
    make_translation_table,
    split_words,
    segment_sums,
    word_spans,
)

BAD, ABSTAIN, GOOD = -1, 0, 1


class LabelingFunction(NamedTuple):
    """A heuristic that votes `GOOD` if its metric is in the `usual` range and `BAD` outside the `tolerated` range.

    It abstains otherwise, and on texts with fewer than `min_words` words.
    """

    usual: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int


LABELING_FUNCTIONS = {
    "symbols_per_word": LabelingFunction((0, 0.05), (0, 0.2), 5),
    "letter_share": LabelingFunction((0.85, 1), (0.7, 1), 10),
    "non_word_share": LabelingFunction((0, 0.1), (0, 0.3), 10),
    "odd_ending_share": LabelingFunction((0, 0.1), (0, 0.3), 10),
    "capital_share": LabelingFunction((0, 0.15), (0, 0.4), 10),
    "exclamations_per_word": LabelingFunction((0, 0.05), (0, 0.3), 5),
    "sentence_ends_per_word": LabelingFunction((0.03, 0.4), (0.005, 0.8), 50),
    "repeated_share": LabelingFunction((0, 0.15), (0, 0.5), 20),
    "stutter_share": LabelingFunction((0, 0.1), (0, 0.3), 15),
    "distinct_pair_share": LabelingFunction((0.7, 1), (0.35, 1), 20),
    "bytes_per_word": LabelingFunction((3, 10), (2, 20), 10),
    "words": LabelingFunction((50, inf), (5, inf), 0),
}

SHARD_ROWS = 2000
MAX_JUNK_CLUSTERS = 8

# Smoothing prior: each labeling function starts with two pseudo-votes per class, of which this many are `BAD`.
_PRIOR_ON_GOOD, _PRIOR_ON_JUNK = 0.2, 1.0
_MAX_STEPS, _TOLERANCE = 1000, 1e-6
_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
_IS_LETTER = np.isin(
    np.arange(256), list(string.ascii_letters.encode() + _NON_ASCII_BYTES)
)
_IS_WORD_END = _IS_LETTER | np.isin(
    np.arange(256), list(string.digits.encode() + b".,;:?!)'\"")
)
_WORD_SHAPE_TABLE = make_translation_table(
    string.ascii_uppercase
    + string.digits
    + string.ascii_lowercase
    + _NON_ASCII_BYTES.decode("latin-1"),
    "A" * 26 + "0" * 10 + "a" * (26 + len(_NON_ASCII_BYTES)),
)
_PLACE_VALUES = 3 ** np.arange(len(LABELING_FUNCTIONS))


def apply_labeling_functions(texts: pa.Array) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    spans = word_spans(texts)
    words = spans.words()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(segment_sums(spans.ends - spans.starts, words.counts), 1)
    lowercase_bytes = string.ascii_lowercase.encode() + _NON_ASCII_BYTES
    n_symbols, n_lowercase, n_uppercase, n_exclamations, n_terminators = count_bytes(
        texts, SYMBOLS, lowercase_bytes, string.ascii_uppercase.encode(), b"!", b".?"
    )
    first_bytes, last_bytes = np.frombuffer(spans.data, np.uint8).take(
        [spans.starts, spans.ends - 1]
    )
    starts, bigrams = words.windows((0, 1))
    bigram_rows = words.owners[starts]
    n_adjacent_repeats = np.bincount(
        bigram_rows, words.hashes[starts] == words.hashes[starts + 1], len(texts)
    )
    n_distinct_bigrams = np.bincount(
        linear.build_hashed_features(bigram_rows, bigrams, len(texts)).rows,
        minlength=len(texts),
    )
    metrics = {
        "symbols_per_word": n_symbols / n_words,
        "letter_share": (n_lowercase + n_uppercase) / n_bytes,
        "non_word_share": segment_sums(
            ~_IS_LETTER[first_bytes] & ~_IS_LETTER[last_bytes], words.counts
        )
        / n_words,
        "odd_ending_share": segment_sums(~_IS_WORD_END[last_bytes], words.counts)
        / n_words,
        "capital_share": n_uppercase / n_bytes,
        "exclamations_per_word": n_exclamations / n_words,
        "sentence_ends_per_word": (n_terminators + n_exclamations) / n_words,
        "repeated_share": segment_sums(
            words.in_repeated_window(REPEAT_WINDOW), words.counts
        )
        / n_words,
        "stutter_share": n_adjacent_repeats / n_words,
        "distinct_pair_share": n_distinct_bigrams / n_words,
        "bytes_per_word": n_bytes / n_words,
        "words": words.counts,
    }
    return np.column_stack(
        [
            _vote(lf, metrics[name], words.counts)
            for name, lf in LABELING_FUNCTIONS.items()
        ]
    )


def _vote(lf: LabelingFunction, metric: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    is_usual, is_tolerated = (
        (low <= metric) & (metric <= high) for low, high in (lf.usual, lf.tolerated)
    )
    return np.select(
        [n_words < lf.min_words, is_usual, ~is_tolerated], [ABSTAIN, GOOD, BAD], ABSTAIN
    )


@dataclass(frozen=True)
class LabelModel:
    """A latent class model of documents: class 0 is good, and the others are junk clusters.

    Each class has a mixture weight (`shares`) and, per labeling function, the rate of `BAD` among non-abstain votes.
    Junk needs several classes: with only one, the maximum-likelihood model would flag only the most common kind.
    """

    shares: np.ndarray
    bad_rates: np.ndarray

    @property
    def good_share(self) -> float:
        return float(self.shares[0])

    @property
    def accuracy_on_good(self) -> np.ndarray:
        """The accuracy of each labeling function on good documents, excluding abstentions."""
        return 1 - self.bad_rates[0]

    @property
    def accuracy_on_bad(self) -> np.ndarray:
        """The accuracy of each labeling function on junk documents, excluding abstentions."""
        return np.average(self.bad_rates[1:], axis=0, weights=self.shares[1:])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        return self._expect(votes)[0][:, 0]

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximization on distinct vote patterns and their document counts.

        The number of junk clusters is selected by the Bayesian information criterion (BIC).
        """
        bic_penalty = (votes.shape[1] + 1) * np.log(counts.sum() + 2) / 2
        initializations = (
            _init_responsibilities(votes == BAD, counts, k)
            for k in range(1, MAX_JUNK_CLUSTERS + 1)
        )
        models = (
            cls._converge(votes, counts, responsibilities)
            for responsibilities in initializations
        )
        return max(
            models,
            key=lambda model: counts @ model._expect(votes)[1]
            - bic_penalty * len(model.shares),
        )

    @classmethod
    def _converge(
        cls, votes: np.ndarray, counts: np.ndarray, responsibilities: np.ndarray
    ) -> "LabelModel":
        prior = np.array(
            [_PRIOR_ON_GOOD, *[_PRIOR_ON_JUNK] * (responsibilities.shape[1] - 1)]
        )[:, None]
        for _ in range(_MAX_STEPS):
            expected_counts = responsibilities.T * counts
            class_sizes = expected_counts.sum(axis=1) + 1
            bad_votes = expected_counts @ (votes == BAD)
            total_votes = expected_counts @ (votes != ABSTAIN)
            model = cls(
                class_sizes / class_sizes.sum(), (bad_votes + prior) / (total_votes + 2)
            )
            previous = responsibilities
            responsibilities = model._expect(votes)[0]
            if np.abs(responsibilities - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def _expect(self, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step: return the class probabilities and the log-likelihood of each row of votes."""
        log_conditional = (votes == BAD) @ np.log(self.bad_rates).T + (
            votes == GOOD
        ) @ np.log1p(-self.bad_rates).T
        log_joint = np.log(self.shares) + log_conditional
        log_likelihood = np.logaddexp.reduce(log_joint, axis=1)
        return np.exp(log_joint - log_likelihood[:, None]), log_likelihood


def _init_responsibilities(
    is_bad: np.ndarray, counts: np.ndarray, n_junk_clusters: int
) -> np.ndarray:
    """Initialize the class responsibilities for expectation-maximization.

    Each `BAD` vote multiplies the probability of being good by 0.25. The remainder goes to the nearest junk cluster,
    and the clusters are seeded with frequent, dissimilar vote patterns.
    """
    responsibilities = np.zeros((len(counts), n_junk_clusters + 1))
    if len(counts):
        distances = [is_bad.sum(axis=1)]
        for _ in range(n_junk_clusters):
            seed = is_bad[np.argmax(counts * np.min(distances, axis=0) ** 2)]
            distances.append((is_bad != seed).sum(axis=1))
        responsibilities[:, 0] = 0.25 ** distances[0]
        responsibilities[
            np.arange(len(counts)), 1 + np.argmin(distances[1:], axis=0)
        ] = (1 - responsibilities[:, 0])
    return responsibilities


def style_features(texts: pa.Array) -> linear.SparseFeatures:
    """Featurize each word by its lowercase form, its shape (`Aaaa,` or `AA!!`) and whether it is in a repeated span."""
    words = split_words(texts, ASCII_LOWER)
    shapes = split_words(texts, _WORD_SHAPE_TABLE).hashes
    repeats = salted_hash(np.ones_like(shapes), words.in_repeated_window(REPEAT_WINDOW))
    return linear.build_hashed_features(
        np.tile(words.owners, 3),
        np.concatenate([words.hashes, ~shapes, repeats]),
        len(texts),
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A label model of the labeling functions' accuracies, and the scorer trained on its posterior labels."""

    labels: LabelModel
    scorer: linear.LinearModel

    @classmethod
    def train(
        cls, docs: DataFrame, max_training_rows: int = 12_000
    ) -> "QualityClassifier":
        """Fit the label model on votes from all documents, then train the scorer on at most `max_training_rows` texts.

        Votes are aggregated by pattern, so at most `3 ** len(LABELING_FUNCTIONS)` rows are collected.
        If `docs` is empty, the scorer predicts a constant 0.5.
        """
        texts = docs.select(sanitized_text())
        pattern_counts = (
            with_text_columns(texts, _encode_vote_patterns, "pattern BIGINT")
            .groupBy("pattern")
            .count()
        )
        codes, counts = (
            np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 2).T
        )
        label_model = LabelModel.fit(codes[:, None] // _PLACE_VALUES % 3 + BAD, counts)

        n_docs = int(counts.sum())
        sample = linear.sample_examples(texts, n_docs, max_training_rows)
        max_rows = min(n_docs, max_training_rows)
        scorer = linear.fit_averaged(
            sample, partial(_train_shard, labels=label_model), max_rows, SHARD_ROWS
        )
        return cls(
            label_model, scorer or linear.LinearModel.constant(label_model.good_share)
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality_score`, from 0 to 1, and `kept`, which is true if the score is at least `threshold`.

        A null, empty or blank text scores 0. Every row is scored independently on its full text, including
        duplicates and null ids, without a shuffle.
        """
        scored = self.scorer.score(docs, style_features, "quality_score")
        return scored.withColumn("kept", col("quality_score") >= threshold)


def _encode_vote_patterns(texts: pa.Array) -> dict[str, np.ndarray]:
    return {"pattern": (apply_labeling_functions(texts) - BAD) @ _PLACE_VALUES}


def _train_shard(shard: pa.Table, labels: LabelModel) -> linear.LinearModel:
    text_batches = [batch["text"] for batch in split_batches(shard.to_batches())]
    targets = np.concatenate(
        [labels.posterior(apply_labeling_functions(texts)) for texts in text_batches]
    )
    return linear.fit_gradient_descent(
        linear.stack_features(map(style_features, text_batches)),
        lambda margins: (linear.sigmoid(margins) - targets) / len(targets),
        start=labels.good_share,
        penalty=0.02 / len(targets),
        steps=100,
    )
