"""Graph contraction: merge nodes into representatives (leaders) and resolve each node's final leader.

Edges are (node, neighbor, ...) rows stored in both directions. A layer is a (node, leader) mapping table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join


def symmetrize_edges(
    pairs: DataFrame, src_col: str, dst_col: str, *columns: str
) -> DataFrame:
    """Expand each node pair into two edges, one in each direction."""
    return pairs.selectExpr(
        f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, neighbor)",
        *columns,
    )


def map_to_leaders(df: DataFrame, layer: Measured, column: str) -> DataFrame:
    """Replace each node in `column` with its leader. Nodes missing from `layer` are left unchanged."""
    leaders = layer.select(col("node").alias(column), col("leader").alias("_leader"))
    mapped = lookup_join(df, leaders, column, "left").withColumn(
        column, coalesce("_leader", column)
    )
    return mapped.select(df.columns)


def contract_edges(edges: DataFrame, layer: Measured) -> DataFrame:
    """Map both endpoints of each edge to their leaders, keeping any resulting duplicate edges and self-loops."""
    return map_to_leaders(map_to_leaders(edges, layer, "node"), layer, "neighbor")


def resolve_final_leaders(layers: Sequence[Measured]) -> Measured:
    """Map the first layer's nodes to their final leaders. Resolving in reverse joins each layer only once."""
    resolved = layers[-1]
    for layer in reversed(layers[:-1]):
        resolved = checkpoint(map_to_leaders(layer.frame, resolved, "leader"))
    return resolved
