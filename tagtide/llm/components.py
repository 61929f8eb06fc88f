"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from tagtide.plans.checkpoints import Measured, checkpoint, write_table
from tagtide.plans.joins import lookup_join


def connected_components(edges: DataFrame) -> Measured:
    """Return (node, component) rows, labeling each component by its smallest node, which gets no row itself.

    `edges` has two columns of the same orderable type. Direction, duplicates, self-loops and edges with a null endpoint
    are ignored. Minimum neighbours are aggregated and joined back, so no task holds all neighbours of a high-degree
    node. The edge count never grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    valid_edges = edges.toDF("one", "other").where("one != other")
    graph = write_table(
        valid_edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
    )
    while graph.rows:
        large_star_edges = _large_star(graph.frame)
        not_converged = bool_or("moved") | (F.min("low") != F.max("low"))
        stars = checkpoint(
            large_star_edges.groupBy("high").agg(
                F.min("low").alias("lowest"), not_converged.alias("unsettled")
            ),
            unsettled=count_if("unsettled"),
        )
        if not stars.metrics["unsettled"]:
            graph.discard()
            return stars.select(
                col("high").alias("node"), col("lowest").alias("component")
            )
        prev_graph = graph
        graph = write_table(_small_star(large_star_edges, stars))
        prev_graph.discard()
    return graph.bounding(graph.frame.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = checkpoint(
        edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    )
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.selectExpr(
        "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, stars: Measured) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    non_min_edges = lookup_join(edges, stars.where("unsettled"), "high").where(
        "low != lowest"
    )
    return (
        non_min_edges.select("low", "lowest")
        .union(stars.frame.select("high", "lowest"))
        .toDF("high", "low")
    )
