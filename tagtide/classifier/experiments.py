"""Experiments that compare word-frequency models.

Each experiment counts the training words once, derives all its vocabularies from those counts, and
scores the test posts against all of them in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from tagtide.classifier.evaluation import accuracy_by, accuracy_aggregates
from tagtide.classifier.labels import labeled_split, topic_labels, with_label
from tagtide.classifier.model import (
    TOP_WORDS,
    WordModel,
    count_words,
    explode_post_words,
    rank_words,
    build_weight_matrix,
)
from tagtide.classifier.scoring import (
    held_out_posts,
    pool_words,
    predict_pools,
    predict_rows,
)
from tagtide.functions.splits import BUCKETS, id_bucket
from tagtide.functions.text import TEXT_COLUMNS
from tagtide.functions.times import week_of
from tagtide.operators.posts import timed_posts
from tagtide.plans.checkpoints import checkpoint
from tagtide.plans.joins import lookup_join
from tagtide.plans.ranking import number_rows

VOCABULARY_SIZES = (25, 50, 100, 200, 500, 2000)
VARIANTS = ALL_WORDS, NO_HASHTAGS = "all_words", "no_hashtags"


def accuracy_without_hashtags(
    topic_posts: DataFrame, top_words: int = TOP_WORDS
) -> DataFrame:
    """Compare test accuracy with and without words containing '#', which usually leak the label."""
    labels = topic_labels(topic_posts)
    posts = labeled_split(topic_posts, labels)
    variant = explode(
        when(col("word").contains("#"), lit([ALL_WORDS])).otherwise(lit(list(VARIANTS)))
    )

    counts = count_words(posts.where("is_training"), "label").withColumn(
        "variant", variant
    )
    weights = build_weight_matrix(
        rank_words(counts, ["variant", "label"], top_words), labels, ["variant"]
    )
    test_words = pool_words(posts.where(~col("is_training"))).withColumn(
        "variant", variant
    )
    return accuracy_by(predict_pools(test_words, weights), "variant", VARIANTS)


def vocabulary_size_sweep(
    topic_posts: DataFrame, sizes: Sequence[int] = VOCABULARY_SIZES
) -> DataFrame:
    """Compute test accuracy for each per-topic vocabulary size."""
    sizes = sorted(set(sizes))
    model = WordModel.train(topic_posts, sizes[-1])
    size = explode(lit(sizes))

    vocabularies = model.vocabulary.withColumn("top_words", size).where(
        col("rank") <= col("top_words")
    )
    weights = build_weight_matrix(vocabularies, model.labels, ["top_words"])
    test_words = pool_words(held_out_posts(topic_posts, model)).withColumn(
        "top_words", size
    )
    return accuracy_by(predict_pools(test_words, weights), "top_words", sizes)


def cross_validate(
    topic_posts: DataFrame, num_folds: int = BUCKETS, top_words: int = TOP_WORDS
) -> DataFrame:
    """Run k-fold cross-validation and return the accuracy per fold. Folds are hash buckets of the post id."""
    labels = topic_labels(topic_posts)
    posts = with_label(topic_posts, labels).withColumn("fold", id_bucket(num_folds))

    out_of_fold_counts = array(
        *(expr(f"count_if(fold IS DISTINCT FROM {fold})") for fold in range(num_folds))
    )
    counts = (
        explode_post_words(posts, "label", "fold")
        .groupBy("label", "word")
        .agg(out_of_fold_counts.alias("counts"))
        .select("label", "word", posexplode("counts").alias("fold", "word_count"))
        .where(col("word_count") > 0)
    )
    weights = build_weight_matrix(
        rank_words(counts, ["fold", "label"], top_words), labels, ["fold"]
    )
    test_words = pool_words(posts.where(col("id").isNotNull()), "fold")
    return accuracy_by(predict_pools(test_words, weights), "fold", range(num_folds))


def weekly_backtest(topic_posts: DataFrame, top_words: int = TOP_WORDS) -> DataFrame:
    """Compute accuracy for each week after the first, training on an expanding window of all prior weeks.

    Each post is scored independently. Ties between topics are broken by code-point order.
    """
    dated_posts = timed_posts(topic_posts.where(col("topic").isNotNull())).select(
        week_of("post_time").alias("week_start"), "topic", *TEXT_COLUMNS
    )
    post_counts = checkpoint(dated_posts.groupBy("week_start", "topic").count()).frame
    labels = number_rows(post_counts.select("topic").distinct(), ["topic"], "label")
    week_window = Window.orderBy("week_start")
    weeks = checkpoint(
        post_counts.groupBy("week_start")
        .agg(F.sum("count").alias("rows"))
        .select(
            "week_start",
            F.sum("rows")
            .over(week_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("training_rows"),
            collect_list("week_start")
            .over(week_window.rowsBetween(1, Window.unboundedFollowing))
            .alias("later"),
        )
    )
    posts = with_label(dated_posts, labels)

    # Cumulative counts never decrease, so a word in a week's vocabulary was also in the top k of the last week in
    # which it appeared. Only those candidates, rather than all words, need to be propagated to later weeks.
    running_total = F.sum("word_count").over(
        Window.partitionBy("label", "word").orderBy("week_start")
    )
    cumulative_counts = count_words(posts, "week_start", "label").withColumn(
        "word_count", running_total
    )
    candidate_words = rank_words(cumulative_counts, ["week_start", "label"], top_words)
    counts = (
        lookup_join(candidate_words, weeks, "week_start")
        .select(explode("later").alias("week_start"), "label", "word", "word_count")
        .groupBy("week_start", "label", "word")
        .agg(F.max("word_count").alias("word_count"))
    )
    weights = build_weight_matrix(
        rank_words(counts, ["week_start", "label"], top_words), labels, ["week_start"]
    )

    test_posts = lookup_join(posts, weeks.where(col("training_rows") > 0), "week_start")
    outcomes = predict_rows(
        test_posts, weights, ["week_start", "training_rows", "label"]
    )
    return (
        outcomes.withColumn("row_count", lit(1))
        .groupBy("week_start", "training_rows")
        .agg(*accuracy_aggregates())
    )
