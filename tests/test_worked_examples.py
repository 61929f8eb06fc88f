"""Test catalog queries on small inputs against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from math import log, log2

import pyarrow.parquet as pq
import pytest

from tagtide.operators.countries import posting_hours
from tagtide.queries.catalog import QUERIES
from tagtide.queries.inputs import TABLES
from tests.building import format_created_at, frame, posts
from tests.comparing import assert_rows

MONDAY = date(2024, 1, 8)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, **tables: list):
        for name, rows in tables.items():
            pq.write_table(
                frame(spark, TABLES[name], rows).toArrow(), tmp_path / f"{name}.parquet"
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def post(tags: str | list, day: int = 8, country: str | None = "AA", **rest) -> dict:
    return {
        "hashtags": list(tags),
        "created_at": format_created_at(f"2024-01-{day:02}"),
        "country_code": country,
        **rest,
    }


def labeled_post(
    post_id: int | None, topic: str | None, text: str, day: int = 8
) -> dict:
    """Build a labeled post. Training IDs: 0 (fold 5), 1 (fold 1) and null (no fold). Test IDs: 3 and -1 (fold 7)."""
    return {
        "id": post_id,
        "topic": topic,
        "text": text,
        "created_at": format_created_at(f"2024-01-{day:02}"),
    }


def test_tag_outside_daily_top_k_can_rank_first_in_rolling_week(run):
    result_df = run(
        "rolling_week_top_hashtags",
        posts=[post("abcde" * 3 + "zzy"), post("fghij" * 3 + "zz", day=14)],
    )
    expected = [
        (MONDAY, "AA", 1, "z", 4),
        *((MONDAY, "AA", rank, tag, 3) for rank, tag in enumerate("abcd", 2)),
    ]
    for day_offset in (*range(-6, 0), *range(1, 7)):
        tags = "abcde" if day_offset < 0 else "fghij"
        expected += [
            (MONDAY + timedelta(day_offset), "AA", rank, tag, 3)
            for rank, tag in enumerate(tags, 1)
        ]
    assert_rows(result_df, expected)


def test_tag_outside_daily_top_k_can_rank_first_in_requested_range(run):
    day1_tags, day2_tags = ([f"{prefix}{i:02}" for i in range(20)] for prefix in "ab")
    requests = [
        (1, "1/8/2024", "01/09/2024"),
        (2, "1/9/2024", "1/9/2024"),
        (3, "1/9/2024", "1/8/2024"),
    ]
    rows = [
        post(day1_tags * 3 + ["z", "z"]),
        post(day2_tags * 3 + ["z", "z"], day=9, country=None),
    ]
    expected = [
        (1, 1, "z", 4),
        *((1, rank, tag, 3) for rank, tag in enumerate(day1_tags[:19], 2)),
    ]
    expected += [(2, rank, tag, 3) for rank, tag in enumerate(day2_tags, 1)]
    assert_rows(
        run("top_hashtags_for_requests", posts=rows, report_requests=requests), expected
    )


def test_backtest_builds_vocabulary_from_cumulative_word_counts(run):
    week1_text, week2_text = (
        " ".join([f"{prefix}{i}" for i in range(200)] * 3) for prefix in ("one", "two")
    )
    rows = [
        labeled_post(0, "a", f"{week1_text} slow slow", 1),
        labeled_post(0, "a", f"{week2_text} slow slow", 8),
    ]
    rows += [
        labeled_post(0, "a", "slow", 15),
        labeled_post(0, "b", "one0", 15),
        labeled_post(0, "a", "two0", 15),
    ]
    expected = [(MONDAY, 1, 1, 0, 1, 0.0), (date(2024, 1, 15), 2, 3, 1, 1, 1 / 3)]
    assert_rows(run("weekly_backtest", topic_posts=rows), expected)


def test_rare_word_enters_fold_vocabulary_when_frequent_words_are_held_out(run):
    top_words = " ".join([f"word{i}" for i in range(200)] * 2)
    rows = [
        labeled_post(0, "a", f"{top_words} rare"),
        labeled_post(1, "a", "rare"),
        labeled_post(None, "b", "other"),
    ]
    expected_by_fold = {5: (1, 1, 0, 1.0), 1: (1, 0, 1, 0.0), 7: (1, 0, 0, 0.0)}
    result_df = run(
        "cross_validate_classifier", topic_posts=[*rows, labeled_post(3, "a", "other")]
    )
    assert_rows(
        result_df,
        [(fold, *expected_by_fold.get(fold, (0, 0, 0, 0.0))) for fold in range(10)],
    )


def test_larger_vocabulary_includes_lower_ranked_words(run):
    words = " ".join(f"w{i:03}" for i in range(1, 101))
    rows = [
        labeled_post(0, "a", words),
        labeled_post(3, "a", "w050"),
        labeled_post(-1, "a", "w051"),
    ]
    expected = [
        (25, 2, 0, 2, 0.0),
        (50, 2, 1, 1, 0.5),
        *((size, 2, 2, 0, 1.0) for size in (100, 200, 500, 2000)),
    ]
    assert_rows(run("vocabulary_size_sweep", topic_posts=rows), expected)


def test_totals_distinguish_null_country_from_subtotal(run):
    result_df = run(
        "topic_country_week_totals",
        posts=[post("a", id=1), post("a", id=1, country=None), post("a")],
    )
    expected = [
        (2 * all_countries + level, topic, country, week, row_count, 1)
        for level, topic, week in [
            (0, "a", MONDAY),
            (1, "a", None),
            (4, None, MONDAY),
            (5, None, None),
        ]
        for all_countries, country, row_count in [
            (0, "AA", 2),
            (0, None, 1),
            (1, None, 3),
        ]
    ]
    assert_rows(result_df, expected)


def test_engagement_percentiles_ignore_nulls(run):
    rows = [
        post("a", retweet_count=count, reply_count=1) for count in (9, 1, None, 4, 2)
    ] + [post("b")]
    assert_rows(
        run("topic_engagement", posts=rows),
        [("a", 5, 16, 5, 2, 9), ("b", 1, 0, 0, None, None)],
    )


def test_country_similarity_accounts_for_unshared_tags(run):
    rows = [
        post("aaabbbb"),
        post(["a", None], country=""),
        post(["c", None], country="CC"),
        post("a", country=None),
    ]
    assert_rows(run("similar_countries", posts=rows), [("", "AA", 1, 0.6)])


def test_restatement_includes_only_changed_ranks(run):
    metadata = {
        "update_id": 1,
        "received_at": datetime(2024, 2, 5, tzinfo=UTC),
        "is_deleted": False,
    }
    rows = [post("aaaa", id=1), post("bc", id=2), post("b", id=2)]
    result_df = run(
        "restate_weekly_reports", posts=rows, post_updates=[post("c", id=2, **metadata)]
    )
    assert_rows(
        result_df,
        [(MONDAY, "AA", 2, "b", 2, "c", 1), (MONDAY, "AA", 3, "c", 1, None, None)],
    )


def test_frequent_itemset_support_counts_rows_not_occurrences(run):
    rows = [
        post("abc"),
        post("cba"),
        post("abcd"),
        post("abdd"),
        post("e"),
        post([None]),
    ]
    expected = [
        (["a", "b"], 2, 4, 0.8),
        (["a", "c"], 2, 3, 0.6),
        (["b", "c"], 2, 3, 0.6),
        (["a", "b", "c"], 3, 3, 0.6),
    ]
    assert_rows(run("frequent_hashtag_sets", posts=rows), expected)


def test_nearest_topic_breaks_distance_ties_by_frequency(run):
    topics = [f"t{i:02}" for i in range(20)]
    edges = [["t00", "a"], ["t19", "t19", "a"], ["a", "b"], ["c", "d"]]
    result_df = run(
        "nearest_topic_hashtags",
        posts=list(map(post, [[topic] * 4 for topic in topics] + edges)),
    )
    expected_non_topics = [
        ("a", "t19", 1),
        ("b", "t19", 2),
        ("c", None, None),
        ("d", None, None),
    ]
    assert_rows(
        result_df, [(topic, topic, 0) for topic in topics] + expected_non_topics
    )


def test_schema_profile_counts_lines_per_json_path_and_type(run):
    lines = [
        '{"a": [1, 2.5, {"b": null}]}',
        '{"a": "x"}',
        '{"a": [3]}',
        '{"a": true',
        "[1]",
    ]
    rows = [
        (n, f"file{n}", datetime(2024, 1, 9 - n, tzinfo=UTC), line)
        for n, line in enumerate(lines)
    ]
    expected = [
        ("a", "array", 2, "file2"),
        ("a", "string", 1, "file1"),
        ("a[]", "number", 2, "file2"),
    ]
    expected += [("a[]", "object", 1, "file0"), ("a[].b", "null", 1, "file0")]
    assert_rows(run("raw_schema_profile", post_lines=rows), expected)


def test_occurrences_rows_and_distinct_posts_are_counted_separately(run):
    rows = [
        post(["a", None, "a"], id=1),
        post("a", id=1),
        {"hashtags": ["a"], "created_at": "soon"},
        post(""),
    ]
    assert_rows(run("hashtag_counts", posts=rows), [("a", 4, 3, 1), (None, 1, 1, 1)])
    dated_rows = [
        (tag, 1, pos, "AA", datetime(2024, 1, 8))
        for tag, pos in [("a", 0), (None, 1), ("a", 2), ("a", 0)]
    ]
    assert_rows(run("hashtag_occurrences"), [*dated_rows, ("a", None, 0, None, None)])


def test_author_concentration_ignores_duplicate_posts(run):
    post_authors = [
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (3, "y"),
        (4, "y"),
        (None, "x"),
        (5, None),
    ]
    entities = {"hashtags": [{"text": "a"}, {"text": "a"}, None]}
    rows = [
        {"id": post_id, "user": {"screen_name": name}, "entities": entities}
        for post_id, name in post_authors
    ]
    assert_rows(
        run("hashtag_author_concentration", raw_posts=rows),
        [("a", 4, 2, "y", 0.75, 1.6)],
    )


def test_word_drift_ranges_from_zero_for_identical_to_one_for_disjoint_words(run):
    rows = [
        labeled_post(0, "a", text, day)
        for text, day in [("cat", 1), ("Cat", 8), ("dog dog", 15), ("dog", 29)]
    ]
    partial_overlap_divergence = (log2(4 / 3) + log2(2 / 3) / 2 + 1 / 2) / 2
    expected = [
        (8, 1, 1, 0, 0.0),
        (15, 2, 2, 2, 1.0),
        (29, 1, 4, 0, partial_overlap_divergence),
    ]
    drift_df = run("topic_word_drift", topic_posts=rows)
    assert_rows(drift_df, [("a", date(2024, 1, day), *rest) for day, *rest in expected])


def test_posting_hours_handle_daylight_saving_time(spark):
    timestamps = [
        "2024-03-30 22:59",
        "2024-03-30 23:00",
        "2024-03-31 01:00",
        "2024-03-31 22:00",
    ]
    posts_df = posts(
        spark,
        [
            {"country_code": "AA", "created_at": format_created_at(ts)}
            for ts in timestamps
        ],
    )
    hours_df = posting_hours(
        posts_df, "3/31/2024", "3/31/2024", "Europe/Berlin", more_than=1
    )
    assert hours_df.count() == 168
    assert_rows(
        hours_df.where("count > 0"), [("AA", 7, 0, 1, 0.5), ("AA", 7, 3, 1, 0.5)]
    )
    with pytest.raises(ValueError, match="no time zone"):
        posting_hours(posts_df, "3/31/2024", "3/31/2024", "Mars/Olympus")
