"""Model scoring. Each occurrence of a word in a label's vocabulary adds its training count to that label's score.

Test posts with the same id and label form a pool and are scored together. The prediction for an id is the
highest-scoring label in any of its pools, with ties broken by the lowest label. New posts are scored row by row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    posexplode,
)

from tagtide.classifier.labels import labeled_split, with_topic_name
from tagtide.classifier.model import WordModel
from tagtide.functions.tags import first_tag_among
from tagtide.functions.text import TEXT_COLUMNS, words
from tagtide.plans.checkpoints import checkpoint, measure
from tagtide.plans.joins import lookup_join
from tagtide.plans.matrix import WeightMatrix
from tagtide.plans.rows import ensure_min_partitions, with_row_key

# Maximum number of topics to inline in an `isin` expression; above this, use a join.
_MAX_LISTED_TOPICS = 1000


def held_out_posts(topic_posts: DataFrame, model: WordModel) -> DataFrame:
    """Return the labeled test posts: (id, text, topic, user_description, label)."""
    return (
        labeled_split(topic_posts, model.labels)
        .where(~col("is_training"))
        .drop("is_training")
    )


def pool_words(test_posts: DataFrame, *columns: str) -> DataFrame:
    """Explode posts into (id, label, *columns, word), adding one null sentinel word per post for counting posts."""
    return test_posts.select(
        "id", "label", *columns, explode(array_append(words(), None)).alias("word")
    )


def predict_pools(pooled_words: DataFrame, weights: WeightMatrix) -> DataFrame:
    """Return one row per pool and vocabulary variant, with the pool's `row_count` and the prediction for its id.

    `predicted_label` and `confidence` (the highest score) are null if none of the id's words are in the vocabulary.
    """
    post_keys = [*weights.keys[:-1], "id"]
    scores = weights.sum_by(
        pooled_words,
        [*post_keys, "label"],
        count_if(col("word").isNull()).alias("row_count"),
    )
    return (
        weights.with_heaviest(scores, across=post_keys)
        .where(col("row_count") > 0)
        .selectExpr(
            *post_keys,
            "label",
            "row_count",
            "best_column AS predicted_label",
            "best_sum AS confidence"
        )
    )


def held_out_outcomes(topic_posts: DataFrame, model: WordModel) -> DataFrame:
    """Run `predict_pools` on the test posts."""
    return predict_pools(pool_words(held_out_posts(topic_posts, model)), model.weights)


def label_scores(topic_posts: DataFrame, model: WordModel) -> DataFrame:
    """Return the matching word count and total weight per test pool and candidate label with at least one match."""
    weights = model.weights
    score_template = "struct(count(weights[{slot}]) AS matching_words, sum(weights[{slot}]) AS total_weight)"
    return (
        weights.attach(pool_words(held_out_posts(topic_posts, model)))
        .groupBy("id", col("label").alias("actual_label"), "block")
        .agg(weights.each_slot(score_template).alias("scores"))
        .select(
            "id", "actual_label", "block", posexplode("scores").alias("slot", "score")
        )
        .select(
            "id",
            "actual_label",
            weights.column_at(col("slot")).alias("candidate_label"),
            "score.*",
        )
        .where(col("matching_words") > 0)
    )


def best_labels(topic_posts: DataFrame, model: WordModel) -> DataFrame:
    """Return one row per test id with a vocabulary match: (id, predicted_label, confidence)."""
    matched = held_out_outcomes(topic_posts, model).where(
        col("predicted_label").isNotNull()
    )
    return matched.select("id", "predicted_label", "confidence").distinct()


def predict_held_out(
    topic_posts: DataFrame, model: WordModel, own_label_if_unmatched: bool = True
) -> DataFrame:
    """Return every test post with its `prediction`.

    By default, a post with no vocabulary match falls back to its true label, which inflates accuracy.
    If `own_label_if_unmatched` is false, its prediction is null.
    """
    posts = held_out_posts(topic_posts, model)
    if model.weights.fits_in_tasks and not measure(topic_posts.select("id")).is_small:
        # Joining on id would shuffle all the text. Only the few duplicate ids need the join; score the rest map-side.
        duplicate_ids = checkpoint(
            posts.groupBy("id").count().where(col("count") > 1).select("id")
        )
        unique_id_predictions = predict_rows(
            lookup_join(posts, duplicate_ids, "id", "left_anti"),
            model.weights,
            posts.columns,
        )
        scored_posts = unique_id_predictions.unionByName(
            _predict_by_id(
                lookup_join(topic_posts, duplicate_ids, "id", "left_semi"), model
            )
        )
    else:
        scored_posts = _predict_by_id(topic_posts, model)
    prediction = (
        coalesce("predicted_label", "label")
        if own_label_if_unmatched
        else col("predicted_label")
    )
    return scored_posts.select(*posts.columns, prediction.alias("prediction"))


def _predict_by_id(topic_posts: DataFrame, model: WordModel) -> DataFrame:
    return lookup_join(
        held_out_posts(topic_posts, model),
        checkpoint(best_labels(topic_posts, model)),
        "id",
        "left",
    )


def predict_rows(
    posts: DataFrame, weights: WeightMatrix, keep: Sequence[str]
) -> DataFrame:
    """Score each row independently: (*keep, predicted_label, confidence). The last two are null if no word matches.

    No sort or shuffle is needed for a model of typical size.
    """
    input_df = posts.select(*dict.fromkeys([*keep, *TEXT_COLUMNS]))
    if weights.fits_in_tasks:
        predictions = input_df.withColumn("best", weights.heaviest_of(words())).select(
            *keep, "best.*"
        )
    else:
        row_words = with_row_key(ensure_min_partitions(input_df)).select(
            "row_key", *keep, explode_outer(words()).alias("word")
        )
        predictions = weights.heaviest_by(row_words, ["row_key", *keep])
    return predictions.selectExpr(
        *keep, "best_column AS predicted_label", "best_sum AS confidence"
    )


def classify_posts(
    posts: DataFrame, model: WordModel, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Predict a topic for each new post: (*keep, predicted_topic, confidence)."""
    predictions = predict_rows(posts, model.weights, keep)
    with_topics = with_topic_name(
        predictions, model.labels, "predicted_label", "predicted_topic"
    )
    return with_topics.select(*keep, "predicted_topic", "confidence")


def filter_posts_without_topic(posts: DataFrame, model: WordModel) -> DataFrame:
    """Return the posts whose hashtags include none of the model's topics."""
    topics = model.labels.where(col("topic").isNotNull()).select("topic")
    if topics.rows <= _MAX_LISTED_TOPICS:
        return posts.where(
            first_tag_among([row.topic for row in topics.frame.collect()]).isNull()
        )
    exploded_tags = (
        posts.select("hashtags").distinct().withColumn("topic", explode("hashtags"))
    )
    matched_tag_lists = checkpoint(
        lookup_join(exploded_tags, topics, "topic", "left_semi")
        .select("hashtags")
        .distinct()
    )
    return lookup_join(posts, matched_tag_lists, "hashtags", "left_anti").select(
        posts.columns
    )
