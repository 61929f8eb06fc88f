import pytest

from tagtide.classifier import evaluation, scoring
from tagtide.classifier.model import WordModel
from tests.building import posts, posts_with_tags, topic_posts
from tests.comparing import assert_rows

MAX_ID = 2**63 - 1

# IDs 0, 1 and 2 fall in the training split; the rest fall in the test split.
PET_POSTS = [
    {"id": 0, "topic": "cats", "text": "purr purr nap"},
    {"id": 1, "topic": "cats", "text": "Purr milk"},
    {"id": 2, "topic": "dogs", "text": "bark nap nap", "user_description": "big dog"},
    {"id": 3, "topic": "cats", "text": "purr nap"},
    {"id": -1, "topic": "cats", "text": "nap nap"},
    {"id": MAX_ID, "topic": "dogs", "text": "ok"},
]


@pytest.fixture(scope="module")
def pets(spark):
    posts_df = topic_posts(spark, PET_POSTS)
    return posts_df, WordModel.train(posts_df)


def test_label_scores_sum_training_word_counts(pets):
    assert_rows(
        scoring.label_scores(*pets),
        [(3, 0, 0, 2, 4), (3, 0, 1, 1, 2), (-1, 0, 0, 2, 2), (-1, 0, 1, 2, 4)],
    )


@pytest.mark.parametrize(("own_label", "unmatched"), [(True, 1), (False, None)])
def test_unmatched_post_falls_back_to_own_label_or_null(pets, own_label, unmatched):
    predictions = scoring.predict_held_out(*pets, own_label_if_unmatched=own_label)
    assert_rows(
        predictions.select("id", "prediction"), [(3, 0), (-1, 1), (MAX_ID, unmatched)]
    )


def test_metrics_report_accuracy_with_and_without_fallback(pets):
    assert_rows(
        evaluation.classifier_metrics(scoring.held_out_outcomes(*pets)),
        [(3, 2, 1, 2 / 3, 1 / 3)],
    )


def test_best_labels_takes_max_score_across_topic_groups_of_same_id(spark, pets):
    same_id_posts = [
        ("cats", "purr"),
        ("dogs", "purr"),
        ("dogs", "bark bark"),
        ("dogs", "big dog"),
    ]
    posts_df = topic_posts(
        spark,
        [{"id": 3, "topic": topic, "text": text} for topic, text in same_id_posts],
    )
    assert_rows(scoring.best_labels(posts_df, pets[1]), [(3, 1, 4)])


def test_saved_model_overwrites_previous_and_scores_rows_independently(
    spark, pets, tmp_path
):
    WordModel.train(topic_posts(spark, [{"topic": "birds", "text": "purr " * 9}])).save(
        str(tmp_path)
    )
    pets[1].save(str(tmp_path))
    new_rows = [
        {"id": 5, "text": "purr"},
        {"id": 5, "text": "purr"},
        {"id": 5, "text": "bark"},
        {},
    ]
    expected = [(5, "cats", 3), (5, "cats", 3), (5, "dogs", 1), (None, None, None)]
    assert_rows(
        scoring.classify_posts(
            posts(spark, new_rows), WordModel.load(spark, str(tmp_path))
        ),
        expected,
    )


@pytest.mark.parametrize("topics", [2, 1500])
def test_filter_posts_without_topic_handles_small_and_large_topic_sets(spark, topics):
    model = WordModel.train(
        topic_posts(spark, [{"topic": f"t{i}"} for i in range(topics)])
    )
    posts_df = posts_with_tags(
        spark, [["x", "t1"], ["T1", None], [], None, [None, "t0"]]
    )
    assert_rows(
        scoring.filter_posts_without_topic(posts_df, model).select("id"),
        [(1,), (2,), (3,)],
    )
