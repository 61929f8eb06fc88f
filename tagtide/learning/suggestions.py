"""Hashtag suggestions based on association rules from a feature (a term or a country) to a hashtag."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_list,
    concat_ws,
    desc,
    exists,
    explode,
    lit,
    sort_array,
    struct,
)

from tagtide.functions.text import TEXT_COLUMNS, extract_terms
from tagtide.functions.times import parse_date
from tagtide.learning.features import count_tags_with_terms
from tagtide.operators.posts import timed_posts
from tagtide.plans.checkpoints import Measured, checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.ranking import top_k_per_group
from tagtide.plans.rows import ensure_min_partitions, with_row_key

NUM_SUGGESTIONS = 5

_COLUMNS = ["id", "hashtags", "country_code", *TEXT_COLUMNS]
# Sentinel feature added to every post. Its rules hold the hashtags' prior probabilities.
_PRIOR_FEATURE = ""


def suggest_hashtags(
    posts: DataFrame, first_test_day: date | str, k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Train on tagged posts before `first_test_day` and return (id, hashtags, suggestions) for the remaining ones."""
    tagged = timed_posts(posts.where(exists("hashtags", lambda tag: tag.isNotNull())))
    is_train = col("post_day") < parse_date(first_test_day)
    train_df, test_df = (
        ensure_min_partitions(tagged.where(split).select(_COLUMNS))
        for split in (is_train, ~is_train)
    )
    return apply_rules(test_df, learn_rules(train_df, k), k)


def learn_rules(
    posts: DataFrame, k: int = NUM_SUGGESTIONS, smoothing: int = 10
) -> Measured:
    """Learn (cue, hashtag, chance) rules from all feature-hashtag pairs, with no minimum support.

    `cue` is the feature and `chance` estimates P(hashtag | feature), smoothed towards the hashtag's prior with a
    pseudo-count of `smoothing` and with the pair count discounted by 0.5. A hashtag is scored by its strongest rule,
    so only a feature's top `k` rules can contribute to a post's top `k`, and the rest are pruned.
    """
    count = col("count")
    is_any_term = col("term").isNull()
    is_any_tag = col("hashtag").isNull()
    counts = checkpoint(
        count_tags_with_terms(posts, _extract_features()), posts=F.max(count)
    )
    marginals = checkpoint(counts.frame.where(is_any_term != is_any_tag))
    prior = count / (counts.metrics["posts"] or 1)
    pairs = lookup_join(
        counts.frame, marginals.select("term", count.alias("term_posts")), "term"
    )
    pairs = lookup_join(
        pairs, marginals.select("hashtag", prior.alias("share")), "hashtag"
    )

    confidence = (count - 0.5 + smoothing * col("share")) / (
        col("term_posts") + smoothing
    )
    prior_rules = marginals.frame.where(is_any_term).select(
        lit(_PRIOR_FEATURE), "hashtag", prior
    )
    rules = (
        pairs.select("term", "hashtag", confidence)
        .union(prior_rules)
        .toDF("cue", "hashtag", "chance")
    )
    return checkpoint(
        top_k_per_group(rules, ["cue"], [desc("chance"), "hashtag"], k).drop("rank")
    )


def apply_rules(
    posts: DataFrame, rules: Measured, k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return each post's top `k` hashtags by descending score. Its existing hashtags are only passed through."""
    post_columns = ["row_key", "id", "hashtags"]
    feature = explode(array_append(_extract_features(), _PRIOR_FEATURE)).alias("cue")
    ranked_tags = sort_array(collect_list(struct(-col("chance"), "hashtag")))["hashtag"]
    return (
        lookup_join(
            with_row_key(posts.select(_COLUMNS)).select(*post_columns, feature),
            rules,
            "cue",
            "left",
        )
        .where(col("hashtag").isNotNull() | (col("cue") == _PRIOR_FEATURE))
        .repartition("row_key")
        .groupBy(*post_columns, "hashtag")
        .agg(F.max("chance").alias("chance"))
        .groupBy(post_columns)
        .agg(array_compact(F.slice(ranked_tags, 1, k)).alias("suggestions"))
        .drop("row_key")
    )


def _extract_features() -> Column:
    return array_append(
        extract_terms(*TEXT_COLUMNS), concat_ws(":", lit("@country"), "country_code")
    )
