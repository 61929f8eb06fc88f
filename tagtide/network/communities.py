"""Hashtag community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

An edge's weight is the number of rows containing both tags, and no edges are pruned. Edges are never materialized:
the weight from a node to a community is summed over the node's tag sets, using the community's tag count in each set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, struct, when

from tagtide.functions.numbers import total
from tagtide.network.contraction import map_to_leaders, resolve_final_leaders
from tagtide.network.tag_sets import members, tag_sets
from tagtide.plans.checkpoints import Measured, checkpoint, write_table
from tagtide.plans.joins import LookupJoiner, lookup_join


def hashtag_communities(posts: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return (hashtag, community, community_size, strength) for each tag that co-occurs with another.

    `strength` is the tag's weighted degree, and each community is labeled with its highest-strength tag. Tags are
    initially grouped by their most frequent tag set. Nodes are reassigned until modularity converges to within
    `tolerance`, then communities are contracted into the nodes of the next level. This repeats until a level improves
    modularity by less than `tolerance`.
    """
    strength = col("weight") * (col("set_size") - 1)
    memberships = members(tag_sets(posts, min_size=2)).withColumnRenamed(
        "hashtag", "node"
    )
    memberships = memberships.withColumns({"tags": lit(1), "strength": strength})
    top_set_key = max_by("set_key", struct("weight", "set_size", "set_key"))
    nodes = checkpoint(
        _aggregate_nodes(memberships, top_set_key), volume=total("strength")
    )
    leaders = nodes.bounding(
        nodes.frame.groupBy("leader").agg(F.min("node").alias("first"))
    )
    assignment = checkpoint(
        lookup_join(nodes.frame, leaders, "leader").selectExpr(
            "node", "strength", "first AS leader"
        )
    )

    layers, modularity = [], -1.0
    while True:
        previous_modularity = modularity
        layer, modularity = _optimize_modularity(
            LookupJoiner(memberships.drop("strength"), "node"),
            assignment,
            nodes.metrics["volume"],
            tolerance,
        )
        layers.append(layer)
        if modularity - previous_modularity < tolerance:
            break
        grouped = map_to_leaders(memberships, layer, "node").groupBy(
            "set_key", "weight", "node"
        )
        memberships = write_table(
            grouped.agg(
                F.sum("tags").alias("tags"), F.sum("strength").alias("strength")
            )
        ).frame
        assignment = checkpoint(_aggregate_nodes(memberships, col("node")))

    tags = resolve_final_leaders(layers).frame
    top_tag = F.min(struct(-col("strength"), "node"))["node"]
    labels = checkpoint(
        tags.groupBy("leader").agg(
            top_tag.alias("community"), count("*").alias("community_size")
        )
    )
    return lookup_join(tags, labels, "leader").selectExpr(
        "node AS hashtag", "community", "community_size", "strength"
    )


def _aggregate_nodes(memberships: DataFrame, leader: Column) -> DataFrame:
    return memberships.groupBy("node").agg(
        F.sum("strength").alias("strength"), leader.alias("leader")
    )


def _optimize_modularity(
    joiner: LookupJoiner, assignment: Measured, volume: int, tolerance: float
) -> tuple[Measured, float]:
    """Move nodes until convergence and return the best assignment (node, strength, leader) with its modularity."""
    best_assignment = assignment
    best_modularity = -1.0
    while True:
        modularity, next_assignment = _move_nodes(joiner, assignment, volume or 1)
        gain = modularity - best_modularity
        materialized = (best_assignment, assignment, next_assignment)
        if gain > 0:
            best_assignment = assignment
            best_modularity = modularity
        has_converged = gain < tolerance or not next_assignment.metrics["moves"]
        assignment = best_assignment if has_converged else next_assignment
        for table in materialized:
            if table is not best_assignment and table is not assignment:
                table.discard()
        if has_converged:
            return best_assignment, best_modularity


def _move_nodes(
    joiner: LookupJoiner, assignment: Measured, volume: int
) -> tuple[float, Measured]:
    """Return the current assignment's modularity and the new assignment after one synchronous round of moves.

    A node stays in its community if its best move is to a smaller one, which prevents two nodes from swapping.
    """
    sizes = assignment.bounding(
        assignment.frame.groupBy("leader").agg(F.sum("strength").alias("size"))
    )
    memberships = joiner.join(
        checkpoint(lookup_join(assignment.frame, sizes, "leader"))
    ).repartition("set_key")
    community_counts = memberships.groupBy("set_key", "leader", "size").sum("tags")
    community_counts = community_counts.toDF(
        "set_key", "target", "target_size", "present"
    )

    is_current = col("target") == col("leader")
    member_weight = col("weight") * col("tags")
    node_columns = ["node", "strength", "leader", "size"]
    candidates = (
        memberships.join(community_counts.hint("merge"), "set_key")
        .groupBy(*node_columns, "target", "target_size")
        .agg(
            F.sum(
                member_weight
                * (col("present") - when(is_current, col("tags")).otherwise(0))
            ).alias("pull"),
            total(member_weight * (col("present") - 1), where=is_current).alias(
                "inside"
            ),
        )
    )
    size_without_node = col("target_size") - when(
        is_current, col("strength")
    ).otherwise(0)
    gain = col("pull") - col("strength") * (size_without_node / volume)
    next_leader = expr(
        "if((target_size, target) > (size, leader), target, leader)"
    ).alias("outcome")
    best_leader = F.max(struct(gain, is_current, "target", next_leader))[
        "outcome"
    ].alias("outcome")
    updated = write_table(
        candidates.groupBy(node_columns).agg(
            best_leader, F.sum("inside").alias("inside")
        ),
        modularity=total(
            (col("inside") - col("strength") * (col("size") / volume)) / volume
        ),
        moves=count_if(col("outcome") != col("leader")),
    )
    return updated.metrics["modularity"], updated.select(
        "node", "strength", col("outcome").alias("leader")
    )
