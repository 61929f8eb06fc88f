"""Linear classifiers on hashed text features, trained in parallel on shards of a bounded sample and then averaged."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, shiftrightunsigned, xxhash64

from tagtide.llm.tasks import Columns, prepare_tasks, with_text_columns

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        return np.bincount(
            self.rows, weights.take(self.columns) * self.values, self.n_rows
        )


def build_hashed_features(
    row_indices: np.ndarray, hashes: np.ndarray, n_rows: int
) -> SparseFeatures:
    """Compute the square root of each feature's relative frequency per text. Non-empty rows have unit L2 norm."""
    columns = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    cells, counts = np.unique(row_indices << FEATURE_BITS | columns, return_counts=True)
    rows = cells >> FEATURE_BITS
    return SparseFeatures(
        rows,
        cells & (NUM_FEATURES - 1),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
        n_rows,
    )


def stack_features(matrices: Iterable[SparseFeatures]) -> SparseFeatures:
    """Stack sparse feature matrices vertically."""
    rows, columns, values, sizes = zip(*matrices, strict=True)
    shifted_rows = [
        indices + offset
        for indices, offset in zip(rows, np.cumsum(sizes) - sizes, strict=True)
    ]
    return SparseFeatures(
        np.concatenate(shifted_rows),
        np.concatenate(columns),
        np.concatenate(values),
        sum(sizes),
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with a weight for each of the `NUM_FEATURES` hashed features, and a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, probability: float) -> "LinearModel":
        """Return a model that predicts the same probability for every text."""
        clipped = np.clip(probability, 1e-9, 1 - 1e-9)
        return cls(
            np.zeros(NUM_FEATURES, np.float32), float(np.log(clipped / (1 - clipped)))
        )

    def score(
        self,
        docs: DataFrame,
        featurize: Callable[[pa.Array], SparseFeatures],
        output_col: str,
    ) -> DataFrame:
        """Add a column with the predicted probability for each text, or 0 for a text without features."""
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def predict_batch(texts: pa.Array) -> Columns:
            features = featurize(texts)
            has_features = np.bincount(features.rows, minlength=len(texts)) > 0
            return {
                output_col: sigmoid(features.times(weights.value) + bias) * has_features
            }

        return with_text_columns(docs, predict_batch, f"{output_col} DOUBLE")


def fit_gradient_descent(
    features: SparseFeatures,
    loss_grad: Callable[[np.ndarray], np.ndarray],
    start: float,
    penalty: float,
    steps: int,
) -> LinearModel:
    """Minimize an L2-regularized loss by gradient descent with Nesterov momentum.

    `loss_grad` returns the gradient of the loss with respect to each row's margin. The model is initialized to the
    constant probability `start`. The learning rate is derived from the row norms, which bound the curvature of a
    logistic loss.
    """
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    compact_features = features._replace(columns=columns)
    row_norm = np.sqrt(np.square(features.values).sum() / features.n_rows) or 1.0
    lr = 2 / (row_norm**2 + 2 * penalty)
    # The bias is the last parameter, scaled so that it updates at the same rate as the weights.
    params = previous = np.append(
        np.zeros(len(active_columns)), LinearModel.constant(start).bias / row_norm
    )
    for step in range(steps):
        lookahead = params + min(step / (step + 3), 0.97) * (params - previous)
        row_grad = loss_grad(
            compact_features.times(lookahead) + lookahead[-1] * row_norm
        )
        weight_grad = np.bincount(
            columns, row_grad.take(features.rows) * features.values, len(active_columns)
        )
        previous = params
        params = lookahead - lr * np.append(
            weight_grad + penalty * lookahead[:-1], row_grad.sum() * row_norm
        )
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[active_columns] = params[:-1]
    return LinearModel(weights, float(params[-1] * row_norm))


def sample_examples(examples: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Sample about `max_rows` examples by `text` hash, and deduplicate so repeated rows cannot dominate a model."""
    fraction = min(1.0, max_rows / max(1, total_rows))
    return examples.where(
        shiftrightunsigned(xxhash64("text"), 2) < int(fraction * (1 << 62))
    ).distinct()


def fit_averaged(
    sample: DataFrame,
    train_fn: Callable[[pa.Table], LinearModel | None],
    max_rows: int,
    shard_rows: int,
) -> LinearModel | None:
    """Hash-partition up to `max_rows` of a sample into shards, train a model per shard, and average the models.

    Only model parameters are collected to the driver. Returns None if no shard could be trained.
    """
    prepare_tasks(sample.sparkSession)
    n_shards = max(1, ceil(max_rows / shard_rows))
    row_number = F.row_number().over(
        Window.partitionBy("shard").orderBy(crc32("text"), *sample.columns)
    )
    sharded = sample.withColumn(
        "shard", pmod(F.hash("text"), lit(n_shards))
    ).withColumn("place", row_number)

    def train_shard(shard: pa.Table) -> pa.Table:
        model = train_fn(shard.sort_by("place"))
        rows = (
            [{"weights": model.weights.astype("<f4").tobytes(), "bias": model.bias}]
            if model
            else []
        )
        return pa.Table.from_pylist(
            rows, pa.schema({"weights": pa.binary(), "bias": pa.float64()})
        )

    capped = sharded.where(col("place") <= max_rows // n_shards)
    models = sorted(
        capped.groupBy("shard")
        .applyInArrow(train_shard, "weights BINARY, bias DOUBLE")
        .collect()
    )
    if not models:
        return None
    weights = sum(np.frombuffer(model.weights, "<f4") for model in models) / len(models)
    return LinearModel(weights, sum(model.bias for model in models) / len(models))
