"""Connected components of the hashtag co-occurrence graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    size,
    struct,
    xxhash64,
)

from tagtide.network.contraction import (
    contract_edges,
    symmetrize_edges,
    resolve_final_leaders,
)
from tagtide.network.tag_sets import frequent_combinations, members, tag_sets
from tagtide.plans.checkpoints import Measured, checkpoint, write_table
from tagtide.plans.joins import lookup_join


def hashtag_groups(posts: DataFrame, min_rows: int = 2) -> DataFrame:
    """Return connected components as (hashtag, group_tag, group_size), linking tags that share `min_rows` or more rows.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into the minimum
    of its neighborhood under a new random ordering, so the graph shrinks geometrically even on long paths. Frequent
    tags sort first, which lets a hub absorb all its neighbors in one iteration.
    """
    pairs = connecting_pairs(tag_sets(posts, min_size=2), min_rows).select(
        _node("a"), _node("b")
    )
    edges = checkpoint(symmetrize_edges(pairs, "a", "b"))
    layers = []
    while edges.rows or not layers:
        min_key = F.min(
            least(
                _node_sort_key("node", len(layers)),
                _node_sort_key("neighbor", len(layers)),
            )
        )
        layers.append(
            write_table(
                edges.frame.groupBy("node").agg(min_key["node"].alias("leader"))
            )
        )
        edges = checkpoint(
            contract_edges(edges.frame, layers[-1]).where("node != neighbor").distinct()
        )

    tags = resolve_final_leaders(layers).frame.select("node.hashtag", "leader")
    components = tags.groupBy("leader").agg(
        F.min("hashtag").alias("group_tag"), count("*").alias("group_size")
    )
    return lookup_join(tags, checkpoint(components), "leader").drop("leader")


def connecting_pairs(sets: Measured, min_rows: int) -> DataFrame:
    """Return a reduced edge list (hashtag_a, hashtag_b, rows_a, rows_b) that preserves connectivity.

    A tag set that occurs in at least `min_rows` rows forms a clique, so a star replaces its pairwise edges.
    """
    is_frequent = col("weight") >= min_rows
    star_edges = sets.frame.where(is_frequent).select(
        col("tags")[0], explode(F.slice("tags", 2, size("tags")))
    )
    _, pairs = frequent_combinations(sets.where(~is_frequent), min_rows, 2)
    edges = star_edges.union(pairs.frame.selectExpr("hashtags[0]", "hashtags[1]")).toDF(
        "hashtag_a", "hashtag_b"
    )
    counts = checkpoint(members(sets).groupBy("hashtag").sum("weight"))
    for side in "ab":
        edges = lookup_join(
            edges,
            counts.bounding(counts.frame.toDF(f"hashtag_{side}", f"rows_{side}")),
            f"hashtag_{side}",
        )
    return edges


def _node(side: str) -> Column:
    frequency_tier = -floor(log2(f"rows_{side}"))
    return struct(
        frequency_tier.alias("obscurity"), col(f"hashtag_{side}").alias("hashtag")
    ).alias(side)


def _node_sort_key(column: str, seed: int) -> Column:
    node = col(column)
    return struct(
        node["obscurity"].alias("tier"),
        xxhash64(node, lit(seed)).alias("lot"),
        node.alias("node"),
    )
