"""Author concentration metrics per hashtag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct


def author_concentration(nested_posts: DataFrame) -> DataFrame:
    """Measure author concentration to distinguish widely used tags from those driven by a few active accounts.

    A use is a distinct (post ID, author, tag) tuple with no nulls, so redelivered posts are counted once. For each tag,
    returns `uses`, `authors`, the most active author (ties broken by code point order) with their share of uses, and
    `effective_authors`: the number of equally active authors that would give the same concentration (the inverse
    Herfindahl index).
    """
    author = col("user.screen_name").alias("author")
    tag = explode("entities.hashtags.text").alias("hashtag")
    counts = (
        nested_posts.select("id", author, tag)
        .dropna()
        .distinct()
        .groupBy("hashtag", "author")
        .count()
    )
    uses = F.sum("count")
    return counts.groupBy("hashtag").agg(
        uses.alias("uses"),
        count("*").alias("authors"),
        F.min(struct(-col("count"), "author"))["author"].alias("top_author"),
        (F.max("count") / uses).alias("top_share"),
        (uses**2 / F.sum(col("count") ** 2)).alias("effective_authors"),
    )
