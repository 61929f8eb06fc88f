"""Topic modeling on post text alone. A topic is a distribution over terms, and a post is a mixture of topics.

The pLSA model (Hofmann, 1999) is fitted by expectation-maximization. Terms are hashed into a fixed number of buckets
(`slots`), so none is dropped and the model size does not depend on the data. Iterations do not shuffle the posts:
each task soft-assigns its terms to topics, and only a bucket-by-topic table is shuffled and summed.
Topics are initialized from anchor terms (Arora et al., 2013), not randomly, so the fit converges in a few iterations.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    when,
)

from tagtide.functions.text import extract_terms
from tagtide.plans.checkpoints import write_table
from tagtide.plans.ranking import top_k_per_group
from tagtide.plans.rows import ensure_min_partitions, pickle_module_by_value

NUM_TOPICS = 30
NUM_HASH_BUCKETS = 2**17
WORDS_PER_NAME = 6

_SKETCH_WIDTH = 96
# Pseudo-count added to each term's frequency to shrink the co-occurrence vectors of rare terms.
_ANCHOR_SHRINKAGE = 20
_MIXTURE_ITERATIONS = 5
# The document-topic prior, and the corpus share below which a topic's prior is scaled down proportionally.
_MIX_PRIOR, _SMALL_TOPIC = 0.05, 0.02
_TERM_PRIOR = 0.01

pickle_module_by_value(__name__)

# Maps (document index per token, bucket per token, matrix) to one row of values per token.
ContributionFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextTopicModel:
    """A fitted topic model: each topic's top terms and the bucket-by-topic matrix of joint probabilities."""

    names: list[str]
    probabilities: np.ndarray

    @classmethod
    def train(
        cls, posts: DataFrame, topics: int = NUM_TOPICS, tolerance: float = 0.01
    ) -> "TextTopicModel":
        """Fit the model on all terms of all posts, excluding hashtags, links and mentions.

        Training stops once an iteration improves the per-token log-likelihood by less than `tolerance`.
        """
        tokenized = ensure_min_partitions(posts.select("text")).select(
            extract_terms("text").alias("terms")
        )
        documents = write_table(
            tokenized.withColumn("slots", transform("terms", _term_bucket))
        ).frame
        totals = _sum_by_bucket(
            documents, lambda _, slots, __: np.ones((len(slots), 1)), np.empty((0, 1))
        )
        if not totals.any():
            return cls([""] * topics, np.ones((NUM_HASH_BUCKETS, topics), np.float32))

        counts = _init_topics(documents, totals, topics)
        log_likelihood = -np.inf
        gain = np.inf
        while gain >= tolerance:
            sums = _sum_by_bucket(
                documents,
                _responsibilities_and_log_likelihood,
                _to_joint_distribution(counts, totals),
                topics + 1,
            )
            prev_log_likelihood = log_likelihood
            log_likelihood = sums[:, -1].sum() / totals.sum()
            counts = sums[:, :-1]
            gain = log_likelihood - prev_log_likelihood
        return cls(
            _build_topic_names(documents, counts / totals.clip(min=1)),
            _to_joint_distribution(counts, totals),
        )

    def with_mix(self, posts: DataFrame) -> DataFrame:
        """Add the topic proportions (`topic_mix`) and the dominant topic (`main_topic`, `main_share`, `topic_words`).

        A post with no terms gets the prior mixture and a null dominant topic.
        """
        probabilities_bc = posts.sparkSession.sparkContext.broadcast(self.probabilities)

        @arrow_udf("ARRAY<DOUBLE>")
        def infer_mixture(documents: pa.Array) -> pa.Array:
            return _to_list_array(
                _infer_topic_mixtures(
                    *_flatten_documents(documents),
                    probabilities_bc.value,
                    len(documents),
                )[1].T
            )

        main_share = when(size("_slots") > 0, array_max("topic_mix"))
        main_topic = (array_position("topic_mix", main_share) - 1).cast("int")
        scored = posts.withColumn(
            "_slots", transform(extract_terms("text"), _term_bucket)
        ).withColumn("topic_mix", infer_mixture("_slots"))
        return scored.select(
            *posts.columns,
            main_topic.alias("main_topic"),
            main_share.alias("main_share"),
            get(lit(self.names), main_topic).alias("topic_words"),
            "topic_mix",
        )


def discover_text_topics(posts: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Fit a topic model on all posts and return (id, main_topic, main_share, topic_words, topic_mix) for each."""
    return (
        TextTopicModel.train(posts, topics)
        .with_mix(ensure_min_partitions(posts.select("id", "text")))
        .drop("text")
    )


def _term_bucket(term: Column) -> Column:
    return pmod(F.hash(term), lit(NUM_HASH_BUCKETS))


def _sum_by_bucket(
    documents: DataFrame,
    contribution_fn: ContributionFn,
    matrix: np.ndarray,
    width: int = 0,
) -> np.ndarray:
    """Sum token contributions by hash bucket, pre-aggregating within each partition before the shuffle."""
    matrix_bc = documents.sparkSession.sparkContext.broadcast(matrix)
    shape = (NUM_HASH_BUCKETS, width or matrix.shape[1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for owners, slots in (_flatten_documents(batch["slots"]) for batch in batches):
            if len(slots):
                buckets, inverse = np.unique(slots, return_inverse=True)
                sums[buckets] += _sum_by_group(
                    inverse,
                    contribution_fn(owners, slots, matrix_bc.value).T,
                    len(buckets),
                ).T
        buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"slot": buckets, "values": _to_list_array(sums[buckets])}
        )

    rows = (
        documents.select("slots")
        .mapInArrow(sum_partition, "slot BIGINT, values ARRAY<DOUBLE>")
        .groupBy("slot")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("values"))).alias("values"))
        .toArrow()
    )
    matrix_bc.destroy()
    sums = np.zeros(shape)
    sums[rows["slot"].to_numpy()] = (
        rows["values"].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
    )
    return sums


def _flatten_documents(documents: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(documents).to_numpy(), documents.flatten().to_numpy()


def _context_vectors(
    owners: np.ndarray, slots: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return, for each token, its document's mean term vector scaled by (n - 1) / n for a document of n tokens."""
    lengths = np.bincount(owners).clip(min=1)
    return (
        _sum_by_group(owners, vectors[slots].T, len(lengths))
        * (lengths - 1)
        / lengths**2
    ).T[owners]


def _init_topics(documents: DataFrame, totals: np.ndarray, topics: int) -> np.ndarray:
    """Initialize each topic from an anchor term's co-occurrences, greedily choosing the term with the largest residual.

    Co-occurrence vectors are sketched by random projection instead of materialized, so every term is a candidate.
    """
    frequencies = totals / totals.sum()
    damping = np.sqrt(totals + _ANCHOR_SHRINKAGE).astype(np.float32)
    vectors = (
        np.random.default_rng(0).standard_normal(
            (NUM_HASH_BUCKETS, _SKETCH_WIDTH), np.float32
        )
        / damping
    )
    vectors = (vectors - (frequencies.T @ vectors).astype(np.float32)) * (totals > 0)
    used_buckets = np.flatnonzero(totals)
    residuals = (_sum_by_bucket(documents, _context_vectors, vectors) / damping)[
        used_buckets
    ]
    anchors = []
    for _ in range(topics):
        squared_norms = (residuals**2).sum(axis=1)
        squared_norms[anchors] = -1
        anchors.append(squared_norms.argmax())
        direction = residuals[anchors[-1]] / (
            np.linalg.norm(residuals[anchors[-1]]) or 1
        )
        residuals -= np.outer(residuals @ direction, direction)

    is_anchor = np.zeros((NUM_HASH_BUCKETS, topics), np.float32)
    is_anchor[used_buckets[anchors], range(topics)] = 1
    cooccurrence = _sum_by_bucket(documents, _context_vectors, is_anchor)
    excess_cooccurrence = (cooccurrence - frequencies * cooccurrence.sum(axis=0)).clip(
        min=0
    )
    # Terms that never co-occur with an anchor inherit the topics of their context, so they do not dilute small topics.
    second_order = _sum_by_bucket(
        documents,
        _context_vectors,
        (cooccurrence / totals.clip(min=1)).astype(np.float32),
    )
    weights = sum(
        part / part.sum(axis=0).clip(min=1e-9)
        for part in (excess_cooccurrence, second_order)
    )
    # Further downweight associations far below their topic's average, such as a single chance co-occurrence.
    affinity = weights / totals.clip(min=1)
    weights *= affinity / (affinity + (affinity * weights).sum(axis=0)).clip(min=1e-30)
    return totals * weights / weights.sum(axis=1, keepdims=True).clip(min=1e-30)


def _to_joint_distribution(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the joint bucket-topic distribution, smoothing each topic with the background term distribution."""
    background = (totals + _TERM_PRIOR) / (totals + _TERM_PRIOR).sum()
    smoothed = counts + _TERM_PRIOR * background * (counts.sum(axis=0) + 1)
    return (smoothed / smoothed.sum()).astype(np.float32)


def _infer_topic_mixtures(
    owners: np.ndarray, slots: np.ndarray, probabilities: np.ndarray, n_documents: int
) -> tuple:
    """Return unnormalized token responsibilities and document mixtures, each with one row per topic.

    Mixtures are initialized to the corpus proportions, so a small topic does not start out as likely as a large one.
    """
    marginals = probabilities.sum(axis=0)[:, None]
    likelihoods = np.ascontiguousarray(probabilities[slots].T) / marginals
    mixtures = marginals.repeat(n_documents, axis=1)
    for _ in range(_MIXTURE_ITERATIONS):
        joint_probs = likelihoods * mixtures.astype(np.float32).take(owners, axis=1)
        counts = _sum_by_group(
            owners, joint_probs / joint_probs.sum(axis=0), n_documents
        )
        # As in variational LDA, suppress topics whose expected count in the document is a fraction of a token.
        mixtures = counts**2 / (counts + 0.5) + _MIX_PRIOR * (
            marginals / _SMALL_TOPIC
        ).clip(max=1)
        mixtures /= mixtures.sum(axis=0)
    return joint_probs, mixtures


def _responsibilities_and_log_likelihood(
    owners: np.ndarray, slots: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    joint_probs, _ = _infer_topic_mixtures(owners, slots, probabilities, owners[-1] + 1)
    token_likelihoods = joint_probs.sum(axis=0)
    return np.vstack([joint_probs / token_likelihoods, np.log(token_likelihoods)]).T


def _build_topic_names(documents: DataFrame, topic_shares: np.ndarray) -> list[str]:
    """Name each topic after its top terms. A term's count is split across topics in its bucket's proportions."""
    shares_bc = documents.sparkSession.sparkContext.broadcast(
        topic_shares.astype(np.float32)
    )
    lookup_shares = arrow_udf(
        lambda slots: _to_list_array(shares_bc.value[slots.to_numpy()]), "ARRAY<DOUBLE>"
    )
    counts = documents.select(explode("terms").alias("term")).groupBy("term").count()
    by_topic = counts.select(
        "*",
        posexplode(lookup_shares(_term_bucket(col("term")))).alias("topic", "share"),
    )
    top_terms = top_k_per_group(
        by_topic, ["topic"], [-col("count") * col("share"), "term"], WORDS_PER_NAME
    )
    rows = sorted(top_terms.select("rank", "topic", "term").collect())
    return [
        " ".join(row.term for row in rows if row.topic == topic)
        for topic in range(topic_shares.shape[1])
    ]


def _sum_by_group(groups: np.ndarray, weights: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, n_groups) for row in weights], float)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
