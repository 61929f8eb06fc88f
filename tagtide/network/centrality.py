"""Weighted PageRank on the hashtag graph, where an edge's weight is the number of rows containing both tags."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, monotonically_increasing_id

from tagtide.network.tag_sets import members, tag_sets
from tagtide.plans.checkpoints import checkpoint, checkpoint_and_clean_shuffle
from tagtide.plans.joins import LookupJoiner, lookup_join

_STEPS_PER_CHECKPOINT = 5


def hashtag_centrality(
    posts: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return (hashtag, strength, score) for each non-isolated tag, with relative score error at most `tolerance`.

    Tag pairs are never materialized. Contributions are summed per tag set, and each tag receives that sum minus
    its own contribution. An iteration is therefore linear rather than quadratic in the set sizes.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance be at least 1e-9"
        )
    sets = tag_sets(posts, min_size=2)
    strength = col("strength")
    # Iterate on numeric node IDs, which are much cheaper to join and shuffle than hashtag strings.
    tags = checkpoint(
        members(sets)
        .groupBy("hashtag")
        .agg(F.sum(col("weight") * (col("set_size") - 1)).alias("strength"))
        .withColumn("node", monotonically_increasing_id()),
        mean_strength=avg(strength),
    )
    memberships = lookup_join(members(sets), tags, "hashtag").select(
        "set_key", "weight", "node"
    )
    joiner = LookupJoiner(checkpoint(memberships).frame, "node")

    # Scores are scaled to a mean of 1 until the end. Start from strength, which approximates undirected PageRank.
    initial = 1 - damping + damping * strength / lit(tags.metrics["mean_strength"])
    state = checkpoint(
        tags.frame.drop("hashtag").withColumns(
            dict.fromkeys(("guess", "last_guess", "score"), initial)
        )
    )
    step_weights = _chebyshev_weights(damping)
    rate = 0.0
    while state.rows:
        for step_weight in islice(step_weights, _STEPS_PER_CHECKPOINT):
            state = state.bounding(_step(joiner.join(state), damping, step_weight))
        residual = (
            F.abs(col("score") - col("last_guess"))
            / (1 - damping)
            / (1 + rate * strength)
        )
        state = checkpoint_and_clean_shuffle(
            state.frame,
            residual=F.max(residual),
            lowest_rate=F.min(col("score") / strength),
        )
        if _has_converged(tolerance, rate, **state.metrics):
            break
        rate = max(state.metrics["lowest_rate"], 0.0)
    scores = state.select("node", (col("score") / state.rows).alias("score"))
    return lookup_join(tags.frame, scores, "node").drop("node")


def _has_converged(
    tolerance: float, rate: float, residual: float, lowest_rate: float
) -> bool:
    """Return whether every score is guaranteed to be within `tolerance`.

    The strength vector is stationary under the random walk. If each tag's PageRank equation holds to within
    residual * (1 - damping) * (1 + rate * strength), its absolute error is therefore at most residual * (true score +
    rate * strength). `lowest_rate`, the minimum score-to-strength ratio, converts this to a relative error bound.
    """
    return (
        lowest_rate > 0
        and residual * (1 + (1 + tolerance) * rate / lowest_rate) <= tolerance
    )


def _step(scored_members: DataFrame, damping: float, step_weight: float) -> DataFrame:
    """Run one PageRank iteration: compute `score` from `guess`, then extrapolate the next estimate."""
    contribution = col("guess") / col("strength")
    incoming_rank = col("weight") * (
        F.sum(contribution).over(Window.partitionBy("set_key")) - contribution
    )
    next_guess = f"last_guess + {step_weight!r}D * (score - last_guess)"
    return (
        scored_members.withColumn("income", incoming_rank)
        .groupBy("node", "strength", "guess", "last_guess")
        .agg((1 - damping + damping * F.sum("income")).alias("score"))
        .selectExpr(
            "node", "strength", f"{next_guess} AS guess", "guess AS last_guess", "score"
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the weights of the Chebyshev semi-iterative method (Golub and Varga, 1961).

    On an undirected graph with damping 0.85, they improve the per-iteration convergence factor from 0.85 to 0.56.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
