"""Validate sketches against exact results and models against held-out data."""

from collections import defaultdict
from random import Random
from time import perf_counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tagtide.functions.text import extract_terms
from tagtide.learning.clusters import cluster_countries
from tagtide.learning.forecast import forecast_country_volume
from tagtide.learning.probabilities import TopicProbabilityModel
from tagtide.learning.suggestions import suggest_hashtags
from tagtide.learning.text_topics import discover_text_topics
from tagtide.plans.checkpoints import checkpoint
from tagtide.queries import sql_parts as sql
from tagtide.queries.inputs import table
from tests.building import format_created_at, frame, posts, topic_posts
from tests.comparing import assert_rows, connect_duckdb, rows_of


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _query_duckdb(input_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(query).fetchall()


def test_topic_model_ignores_hashtags_in_text(spark, tmp_path):
    training = [
        {"topic": topic, "text": f"#{topic} {word}"}
        for topic, word in (("cats", "purr"), ("", "bark"))
    ] * 5
    model = TopicProbabilityModel.train(
        topic_posts(spark, [*training, {"text": "no topic"}]), str(tmp_path)
    )
    texts = ["bark", "bark #cats", "purr#cats bark", None]
    predictions = model.predict(
        posts(spark, [{"text": text} for text in texts]).repartition(2)
    )
    by_text = {
        text: rest
        for text, *rest in rows_of(
            predictions.select("text", "predicted_topic", "probability")
        )
    }
    assert by_text["bark"] == by_text["bark #cats"] == by_text["purr#cats bark"]
    assert by_text["bark"][0] == "" and by_text["bark"][1] > by_text[None][
        1
    ] == pytest.approx(0.5, abs=0.01)


def test_topic_model_learns_from_single_occurrence_terms(spark, tmp_path):
    training = [{"topic": "cats", "text": "purr"}, {"topic": "dogs", "text": "bark"}]
    model = TopicProbabilityModel.train(topic_posts(spark, training), str(tmp_path))
    predictions = model.predict(topic_posts(spark, training))
    assert_rows(
        predictions.select("topic", "predicted_topic"),
        [("cats", "cats"), ("dogs", "dogs")],
    )


@pytest.mark.parametrize("topics", [1, 3])
def test_predicted_probabilities_match_saved_regression_model(spark, tmp_path, topics):
    training = [{"topic": theme, "text": words} for theme, words in THEMES.items()][
        :topics
    ]
    model = TopicProbabilityModel.train(
        topic_posts(spark, [*training, training[0]]), str(tmp_path), iterations=5
    )
    posts_df = posts(
        spark,
        [{"text": text} for text in ("soup rice", "rain wind paw", "unheard", None)],
    )
    scored_rows = model.stages.transform(
        posts_df.withColumn("terms", extract_terms("text"))
    ).collect()
    labels = model.stages.stages[0].labels
    expected = [
        (row.text, labels[int(row.prediction)], float(max(row.probability)))
        for row in scored_rows
    ]
    assert_rows(
        model.predict(posts_df).select("text", "predicted_topic", "probability"),
        expected,
    )


def test_prediction_time_does_not_scale_with_vocabulary_size(spark, tmp_path):
    text_expr = "concat_ws(' ', transform(sequence(id, id + 4), number -> concat('w', number))) AS text"
    unlabeled_df = spark.range(0, 40_000, 1, 1).selectExpr(
        text_expr, "'' AS user_description"
    )

    def time_prediction(vocab_size: int) -> float:
        training = [
            {
                "topic": f"t{n}",
                "text": " ".join(f"w{k}" for k in range(n, vocab_size, 20)),
            }
            for n in range(20)
        ]
        model = TopicProbabilityModel.train(
            topic_posts(spark, training), str(tmp_path / str(vocab_size)), iterations=1
        )
        predictions = model.predict(unlabeled_df)
        start = perf_counter()
        assert_rows(predictions.agg(count_if(col("probability") > 0)), [(40_000,)])
        return perf_counter() - start

    baseline_seconds = time_prediction(100)
    assert time_prediction(80_000) < 3 * baseline_seconds


def test_suggestions_include_single_occurrence_hashtags(spark):
    rows = [
        {
            "text": f"word{n}",
            "hashtags": [f"tag{n}"],
            "created_at": format_created_at("2024-01-28"),
        }
        for n in range(100)
    ]
    held_out = {
        "text": "word77",
        "hashtags": ["new"],
        "created_at": format_created_at("2024-01-29"),
    }
    assert_rows(
        suggest_hashtags(posts(spark, [*rows, held_out]), "01/29/2024", k=1),
        [(None, ["new"], ["tag77"])],
    )


def test_suggestions_use_words_and_ignore_hashtags_in_text(spark):
    training = [("purr", "cats")] * 6 + [("bark", "dogs")] * 8
    rows = [
        {
            "text": f"{word} #{tag}",
            "hashtags": [tag],
            "created_at": format_created_at("2024-01-28"),
        }
        for word, tag in training
    ]
    held_out = {
        "text": "purr #dogs",
        "hashtags": [None, "dogs"],
        "created_at": format_created_at("2024-01-29"),
    }
    rows += [
        held_out,
        held_out,
        {**held_out, "id": 1, "text": None},
        {**held_out, "hashtags": [None]},
    ]
    expected = [(None, [None, "dogs"], ["cats", "dogs"])] * 2 + [
        (1, [None, "dogs"], ["dogs", "cats"])
    ]
    assert_rows(suggest_hashtags(posts(spark, rows), "01/29/2024"), expected)


def test_countries_with_same_hashtag_distribution_share_cluster(spark):
    pairs = [("AA", "a"), ("BB", "a"), ("BB", "a"), ("CC", "b")]
    actual = rows_of(
        cluster_countries(
            posts(
                spark,
                [{"country_code": code, "hashtags": [tag]} for code, tag in pairs],
            )
        )
    )
    assert [cluster for _, _, cluster, _ in actual] in ([0, 0, 1], [1, 1, 0])


def test_forecast_does_not_leak_future_data(spark):
    past = [
        {"country_code": "AA", "created_at": format_created_at(f"2024-01-{day}")}
        for day in (15, 22, 22, 23)
    ]
    future = [
        {"country_code": code, "created_at": format_created_at("2024-01-29")}
        for code in ("AA", "AA", "BB")
    ]
    past_only_df, with_future_df = (
        forecast_country_volume(posts(spark, rows), "01/29/2024")
        for rows in (past, past + future)
    )
    assert_rows(with_future_df.drop("actual"), rows_of(past_only_df.drop("actual")))
    assert_rows(with_future_df.agg(count("*"), F.sum("actual")), [(7, 2)])


def test_forecast_is_robust_to_one_day_spike(spark):
    timestamps = [format_created_at(f"2024-01-{day}") for day in range(15, 29)]
    daily_rows = [
        {"country_code": code, "created_at": timestamp}
        for code in ("AA", "BB")
        for timestamp in timestamps
    ]
    spike_rows = [
        {"country_code": "AA", "created_at": format_created_at("2024-01-24")}
    ] * 5000
    forecasts = rows_of(
        forecast_country_volume(
            posts(spark, daily_rows * 10 + spike_rows), "01/29/2024"
        )
    )
    assert all(8 < forecast < 30 for *_, forecast in forecasts)


def test_forecast_follows_week_long_level_shift(spark):
    daily_rows = [
        {"country_code": "AA", "created_at": format_created_at(f"2024-01-{day:02}")}
        for day in range(1, 29)
    ]
    forecasts = rows_of(
        forecast_country_volume(
            posts(spark, daily_rows * 10 + daily_rows[-7:] * 190), "01/29/2024"
        )
    )
    assert all(forecast > 60 for *_, forecast in forecasts)


THEMES = {
    "pets": "purr bark leash paw fur",
    "food": "soup bread salt oven rice",
    "sky": "cloud rain wind star moon",
}


def _random_theme_text(rng: Random, theme: str) -> str:
    return " ".join(rng.sample(THEMES[theme].split(), 4))


def test_text_topics_recover_separate_themes(spark):
    rng, themes = Random(5), list(THEMES) * 100
    rows = [
        {"id": i, "text": f"{_random_theme_text(rng, theme)} #secret"}
        for i, theme in enumerate(themes)
    ]
    actual = rows_of(
        discover_text_topics(posts(spark, [*rows, {"text": "#secret"}, {}]), topics=6)
    )
    assert len(actual) == len(rows) + 2

    themes_by_topic = defaultdict(set)
    for post_id, main_topic, _, words, distribution in actual:
        assert sum(distribution) == pytest.approx(1) and len(distribution) == 6
        assert (main_topic is None) == (post_id is None)
        if post_id is not None:
            assert "secret" not in words
            themes_by_topic[main_topic].add(themes[post_id])
    assert all(len(topic_themes) == 1 for topic_themes in themes_by_topic.values())


def test_text_topics_recover_rare_theme_in_large_vocabulary(spark):
    rng = Random(5)
    noise_terms = [f"w{i}" for i in range(9000)] * 30
    rng.shuffle(noise_terms)
    rows = [
        {"id": 0, "text": " ".join(noise_terms[start : start + 20])}
        for start in range(0, len(noise_terms), 20)
    ]
    rows += [{"id": 1, "text": _random_theme_text(rng, "sky")} for _ in range(28)]
    topics_df = (
        discover_text_topics(posts(spark, rows), topics=4)
        .select("id", "topic_words")
        .distinct()
    )
    topic_words = [
        words for post_id, words in rows_of(topics_df) if post_id == 1 or words is None
    ]
    assert len(topic_words) == 1 and set(THEMES["sky"].split()) <= set(
        topic_words[0].split()
    ), topic_words
