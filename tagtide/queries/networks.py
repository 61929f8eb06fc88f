"""Queries over the quote graph and the hashtag co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.network import centrality, communities, distances, groups, tag_sets
from tagtide.operators import quotes
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import table


def quote_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes by quoting country and quoted country."""
    return quotes.quote_country_flows(table(spark, data_dir, "posts"))


QUOTE_COUNTRY_FLOWS_SQL = """
    SELECT country_code AS from_country, to_country,
        count(*) AS quotes, count(DISTINCT quoted_status_id) AS quoted_posts
    FROM posts LEFT JOIN (SELECT id AS quoted_status_id, min(country_code) AS to_country FROM posts GROUP BY id)
        USING (quoted_status_id)
    WHERE country_code IS NOT NULL AND quoted_status_id IS NOT NULL GROUP BY ALL"""


def quote_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each quote to the root post of its chain."""
    return quotes.quote_cascades(table(spark, data_dir, "posts"))


QUOTE_CASCADES_SQL = """
    WITH RECURSIVE links AS (
        SELECT id, min(quoted_status_id) AS parent FROM posts
        WHERE id IS NOT NULL AND quoted_status_id IS NOT NULL GROUP BY id),
    rooted AS (
        SELECT id, parent AS root_id, 1 AS depth, EXISTS (FROM posts WHERE posts.id = parent) AS root_collected
        FROM links WHERE parent NOT IN (SELECT id FROM links)
        UNION ALL
        SELECT links.id, root_id, depth + 1, root_collected FROM rooted JOIN links ON links.parent = rooted.id)
    SELECT id, root_id, depth, root_collected FROM links LEFT JOIN rooted USING (id)"""


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and compute their lift."""
    return tag_sets.related_hashtags(table(spark, data_dir, "posts"))


RELATED_HASHTAGS_SQL = f"""
    WITH {sql.TAG_SETS}, singles AS (SELECT hashtag, count(*) AS held_by FROM members GROUP BY 1)
    SELECT hashtag_a, hashtag_b, together, a.held_by AS rows_a, b.held_by AS rows_b,
        together * (SELECT count(*) FROM sets) / (a.held_by * b.held_by) AS lift
    FROM pairs JOIN singles a ON a.hashtag = hashtag_a JOIN singles b ON b.hashtag = hashtag_b
    WHERE hashtag_a < hashtag_b AND together >= 3"""


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hashtags."""
    return tag_sets.frequent_hashtag_sets(table(spark, data_dir, "posts"))


FREQUENT_HASHTAG_SETS_SQL = f"""
    WITH RECURSIVE {sql.TAG_SETS},
    subsets AS (
        SELECT set_key, [hashtag] AS hashtags FROM members
        UNION ALL
        SELECT set_key, list_append(hashtags, hashtag) FROM subsets JOIN members USING (set_key)
        WHERE hashtag > hashtags[-1] AND len(hashtags) < 4)
    SELECT hashtags, len(hashtags)::INT AS tag_count, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM sets) AS support
    FROM subsets WHERE len(hashtags) > 1 GROUP BY hashtags
    HAVING count(*) >= 3 AND count(*) * 2000 >= (SELECT count(*) FROM sets)"""


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hashtags linked by repeated co-occurrence."""
    return groups.hashtag_groups(table(spark, data_dir, "posts"))


HASHTAG_GROUPS_SQL = f"""
    WITH RECURSIVE {sql.TAG_SETS},
    links AS (SELECT * FROM pairs WHERE together >= 2),
    reach AS (
        SELECT hashtag_a AS origin, hashtag_a AS hashtag FROM links GROUP BY hashtag_a HAVING hashtag_a < min(hashtag_b)
        UNION SELECT origin, hashtag_b FROM reach JOIN links ON hashtag_a = hashtag AND hashtag_b > origin)
    SELECT hashtag, min(origin) AS group_tag, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY hashtag"""


def nearest_topic_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's nearest topic by hop count in the co-occurrence graph."""
    return distances.nearest_topic_hashtags(table(spark, data_dir, "posts"))


NEAREST_TOPIC_HASHTAGS_SQL = f"""
    WITH RECURSIVE {sql.TAG_SETS}, {sql.ranked_tags_cte()},
    reached(hashtag, rank, hops) USING KEY (hashtag) AS (
        SELECT hashtag, rank, 0 FROM ranked WHERE rank <= 20 AND hashtag IS NOT NULL
        UNION ALL
        SELECT hashtag_b, min(rank), min(hops) + 1 FROM reached JOIN pairs ON hashtag_a = hashtag
        WHERE hashtag_b NOT IN (SELECT hashtag FROM recurring.reached) GROUP BY hashtag_b)
    SELECT tag.hashtag, topic.hashtag AS topic, hops
    FROM ranked tag LEFT JOIN reached USING (hashtag) LEFT JOIN ranked topic ON topic.rank = reached.rank
    WHERE tag.hashtag IS NOT NULL"""


def hashtag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each hashtag in the co-occurrence graph."""
    return centrality.hashtag_centrality(table(spark, data_dir, "posts"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected hashtag communities, which can serve as broader topics."""
    return communities.hashtag_communities(table(spark, data_dir, "posts"))
