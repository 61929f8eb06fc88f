"""Topic assignment. A post's topic is the first of its tags that is among the top hashtags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from tagtide.functions.numbers import safe_divide, total
from tagtide.functions.tags import first_tag_among, has_tags
from tagtide.functions.times import week_of
from tagtide.operators.hashtags import (
    TOP_HASHTAGS,
    count_hashtags,
    rank_hashtags,
    top_hashtags,
)
from tagtide.operators.posts import timed_posts
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.rows import with_column_computed_once, with_row_key

LIST_SIZES = (5, 10, 20, 50, 100, 1000, 10000)


def topic_list(
    posts: DataFrame, k: int = TOP_HASHTAGS, ranking: DataFrame | None = None
) -> list[str]:
    """Return the topics, most frequent first. The null tag can rank in the top `k` but is excluded from the result.

    The posts are not scanned if a precomputed `ranking` from `top_hashtags` is provided.
    """
    ranking = (
        top_hashtags(posts, k) if ranking is None else ranking.orderBy("rank").limit(k)
    )
    return [row.hashtag for row in ranking.collect() if row.hashtag is not None]


def with_topic(posts: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return posts tagged with one of `topics`, replacing `hashtags` with `topic`. Requires no shuffle."""
    tagged = with_column_computed_once(
        posts.where(has_tags()), "topic", first_tag_among(topics)
    )
    columns = ["topic" if name == "hashtags" else name for name in posts.columns]
    return tagged.where(col("topic").isNotNull()).select(columns)


def assign_topics(posts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Assign each post a topic from the dataset's top `k` tags, dropping posts with no match."""
    return with_topic(posts, topic_list(posts, k))


def assign_local_topics(posts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Assign each post a topic from its country's top `k` tags, returning (id, country_code, topic, topic_rank)."""
    valid_posts = posts.where(col("country_code").isNotNull() & has_tags()).select(
        "id", "country_code", "hashtags"
    )
    ranking = rank_hashtags(
        count_hashtags(valid_posts, "country_code"), ["country_code"], k
    )
    ranks = checkpoint(
        ranking.where(col("hashtag").isNotNull())
        .groupBy("country_code")
        .agg(map_from_entries(collect_list(struct("hashtag", "rank"))).alias("ranks"))
    )
    topic = get(
        F.filter("hashtags", lambda tag: try_element_at("ranks", tag).isNotNull()), 0
    )
    return (
        with_column_computed_once(
            lookup_join(valid_posts, ranks, "country_code"), "topic", topic
        )
        .where(col("topic").isNotNull())
        .select(
            "id",
            "country_code",
            "topic",
            try_element_at("ranks", "topic").alias("topic_rank"),
        )
    )


def topic_coverage_curve(
    posts: DataFrame, list_sizes: Sequence[int] = LIST_SIZES
) -> DataFrame:
    """For each topic list size `k`, count the posts that would be covered and the distinct topics assigned."""
    sizes = sorted(set(list_sizes))
    ranks = checkpoint(top_hashtags(posts, sizes[-1]).select("hashtag", "rank"))
    tags = with_row_key(posts.where(has_tags()).select("hashtags")).select(
        "row_key", posexplode("hashtags").alias("place", "hashtag")
    )
    ranked = lookup_join(
        tags.where(col("hashtag").isNotNull()), ranks, "hashtag", "left"
    )
    # Topics are identified by rank, which is null if the post has no topic.
    topic_ranks = array(
        *(expr(f"min_by(rank, if(rank <= {k:d}, place, NULL))") for k in sizes)
    )
    size_topic_pairs = arrays_zip(lit(sizes).alias("k"), col("topics").alias("topic"))
    assignments = (
        ranked.groupBy("row_key")
        .agg(topic_ranks.alias("topics"))
        .select(inline(size_topic_pairs))
    )

    all_sizes = posts.sparkSession.range(1).select(explode(lit(sizes)).alias("k"))
    counts = (
        assignments.groupBy("k", "topic")
        .count()
        .unionByName(all_sizes, allowMissingColumns=True)
    )
    covered_rows = total("count", where=col("topic").isNotNull())
    return counts.groupBy("k").agg(
        covered_rows.alias("covered_rows"),
        count("topic").alias("topics"),
        safe_divide(covered_rows, F.sum("count")).alias("covered_share"),
    )


def topic_country_week_totals(topic_posts: DataFrame) -> DataFrame:
    """Count rows and distinct post ids by topic, country and week, with all subtotals.

    `level` is the grouping ID bitmask of rolled-up dimensions: 4 for topic, 2 for country and 1 for week.
    """
    dims = ["topic", "country_code", "week_start"]
    counts_by_id = (
        timed_posts(topic_posts)
        .withColumn("week_start", week_of("post_time"))
        .groupBy("id", *dims)
        .count()
    )
    # An id in a single cell adds 1 to each of that cell's subtotals. Only the few ids spanning multiple
    # cells are passed through the cube, which would otherwise shuffle every id eight times.
    spans_multiple_cells = count("*").over(Window.partitionBy("id")) > 1
    cells = (
        counts_by_id.select(
            *dims,
            "count",
            when(spans_multiple_cells, col("id")).alias("spread_id"),
            "id",
        )
        .groupBy(*dims, "spread_id")
        .agg(F.sum("count").alias("rows"), count("id").alias("ids"))
    )
    post_count = total("ids", where=col("spread_id").isNull()) + count_distinct(
        "spread_id"
    )
    totals = cells.cube(*dims).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("row_count"),
        post_count.alias("post_count"),
    )
    return totals.select("level", *dims, "row_count", "post_count")
