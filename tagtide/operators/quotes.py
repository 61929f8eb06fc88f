"""Quote graph analysis: flows between countries and quote cascades."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from tagtide.plans.checkpoints import Measured, write_table
from tagtide.plans.joins import lookup_join

# Broadcast joins need no shuffle, so each pass chains several pointer jumps.
_JUMPS_PER_BROADCAST = 7


def quote_country_flows(posts: DataFrame) -> DataFrame:
    """Count quotes and distinct quoted posts per source and target country. `to_country` is null if unknown.

    Quotes are pre-aggregated to limit join skew: a viral post contributes only one row per quoting country.
    """
    posts_with_country = posts.where(col("country_code").isNotNull())
    quote_counts = (
        posts_with_country.where(col("quoted_status_id").isNotNull())
        .groupBy(
            col("quoted_status_id").alias("id"),
            col("country_code").alias("from_country"),
        )
        .count()
    )
    post_countries = posts_with_country.groupBy("id").agg(
        F.min("country_code").alias("to_country")
    )
    return (
        quote_counts.join(post_countries.hint("merge"), "id", "left")
        .groupBy("from_country", "to_country")
        .agg(F.sum("count").alias("quotes"), count("*").alias("quoted_posts"))
    )


def quote_cascades(posts: DataFrame) -> DataFrame:
    """Find the root of each quoting post's chain, returning (id, root_id, depth, root_collected).

    An id's parent is the smallest id quoted by any of its rows. `root_id`, `depth` and `root_collected`
    are null if the chain reaches a cycle.
    """
    node_records = posts.where(col("id").isNotNull()).select(
        expr(
            """stack(2, id, quoted_status_id, true, false,
                        quoted_status_id, NULL, false, true) AS (id, parent, is_collected, is_quoted)"""
        )
    )
    nodes = write_table(
        node_records.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("parent").alias("parent"),
            F.max("is_collected").alias("is_collected"),
            F.max("is_quoted").alias("is_quoted"),
        )
        .where(col("parent").isNotNull() | col("is_quoted"))
        .select(
            "id",
            coalesce("parent", "id").alias("ancestor"),
            col("parent").isNotNull().cast("long").alias("depth"),
            when(col("parent").isNull(), col("is_collected")).alias("root_collected"),
            "is_quoted",
        )
    )
    # Most quotes are leaf nodes, so resolve the quoted nodes first and join the leaves afterwards.
    resolved = _resolve_roots(
        nodes.where("is_quoted").select("id", "ancestor", "depth", "root_collected")
    )
    return _jump_pointers(nodes.frame.where(col("depth") > 0), resolved).select(
        "id",
        col("ancestor").alias("root_id"),
        col("depth").cast("int"),
        "root_collected",
    )


def _resolve_roots(nodes: Measured) -> Measured:
    """Resolve each node's root by pointer jumping. Each pass at least doubles the distance a pointer covers.

    A node is resolved once `root_collected` is non-null. While resolvable nodes remain, each pass resolves at
    least the one closest to a root. If a pass resolves none, all remaining nodes lead to cycles.
    """
    is_resolved = col("root_collected").isNotNull()
    resolved = nodes.where(is_resolved)
    unresolved = nodes.where(~is_resolved)
    while unresolved.rows:
        updated = write_table(
            _run_jump_pass(unresolved, resolved.union(unresolved)),
            arrived=count_if(is_resolved),
        )
        resolved_count = updated.metrics["arrived"]
        if not resolved_count:
            break
        resolved = resolved.union(_filter_nodes(updated, is_resolved, resolved_count))
        unresolved = _filter_nodes(updated, ~is_resolved, updated.rows - resolved_count)
    return resolved


def _filter_nodes(nodes: Measured, condition: Column, row_count: int) -> Measured:
    """Filter nodes, given the matching `row_count`. Rows are fixed-width, so the size is derived from the count."""
    return Measured(
        nodes.frame.where(condition), row_count, nodes.size // nodes.rows * row_count
    )


def _run_jump_pass(unresolved: Measured, pointers: Measured) -> DataFrame:
    """Run one pointer-jumping pass, avoiding a shuffle if either side is small enough to broadcast."""
    if pointers.is_small:
        return reduce(
            _jump_pointers, [pointers] * _JUMPS_PER_BROADCAST, unresolved.frame
        )
    if unresolved.is_small:
        ancestors = unresolved.select(col("ancestor").alias("id"))
        pointers = unresolved.bounding(
            lookup_join(pointers.frame, ancestors, "id", "left_semi")
        )
    return _jump_pointers(unresolved.frame, pointers)


def _jump_pointers(nodes: DataFrame, pointers: Measured) -> DataFrame:
    """Replace each node's pointer with its ancestor's pointer and accumulate the depth."""
    next_hops = pointers.bounding(
        pointers.frame.toDF("ancestor", "next_ancestor", "steps", "next_collected")
    )
    return lookup_join(nodes, next_hops, "ancestor", "left").selectExpr(
        "id",
        "next_ancestor AS ancestor",
        "depth + steps AS depth",
        "next_collected AS root_collected",
    )
