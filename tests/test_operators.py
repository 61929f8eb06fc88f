from datetime import date

import pytest

from tagtide.operators import countries, hashtags, requests, topics, views, weekly
from tagtide.operators.quotes import quote_cascades
from tagtide.plans.checkpoints import BROADCAST_LIMIT_SETTING
from tagtide.schemas import REPORT_REQUEST
from tests.building import format_created_at, frame, posts, posts_with_tags
from tests.comparing import assert_rows


def test_top_hashtags_counts_all_occurrences_and_breaks_ties_by_code_point(spark):
    ranking = hashtags.top_hashtags(
        posts_with_tags(spark, [["b", "b"], ["a", "B"], [None, "c"], [], None]), k=4
    )
    assert_rows(ranking, [(1, "b", 2), (2, None, 1), (3, "B", 1), (4, "a", 1)])
    assert_rows(hashtags.format_hashtag_list(ranking), [("b, null, B, a",)])


def test_assign_topics_picks_first_top_hashtag_in_post(spark):
    tag_lists = [
        ["rare", None, "it's", "top"],
        ["top", "top", "it's"],
        [None, None],
        ["other"],
    ]
    assert_rows(
        topics.assign_topics(posts_with_tags(spark, tag_lists), k=3).select(
            "id", "topic"
        ),
        [(0, "it's"), (1, "top")],
    )


def test_country_counts_uses_exclusive_threshold_and_inclusive_end_date(spark):
    rows = [
        {"country_code": code, "created_at": format_created_at("2024-01-31 23:59:59")}
        for code in ["AA"] * 50 + [""] * 51
    ]
    rows += [
        {"country_code": "AA", "created_at": time}
        for time in (
            format_created_at("2024-02-01"),
            format_created_at("2024-01-01", "+0100"),
            None,
        )
    ]
    assert_rows(
        countries.country_counts(posts(spark, rows), "01/01/2024", date(2024, 1, 31)),
        [("", 51)],
    )


@pytest.mark.parametrize(("full_last_day", "count"), [(False, 2), (True, 3)])
def test_full_last_day_controls_end_of_week_boundary(spark, full_last_day, count):
    times = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-07",
        "2024-01-07 00:00:01",
        "2024-01-08",
    ]
    posts_df = posts(
        spark,
        [
            {
                "country_code": "AA",
                "created_at": format_created_at(time),
                "hashtags": ["a"],
            }
            for time in times
        ],
    )
    assert_rows(
        weekly.weekly_top_topics(posts_df, "01/01/2024", full_last_day=full_last_day),
        [("AA", "a", count)],
    )


def test_invalid_requests_include_rejection_reason(spark):
    cases = [
        (1, None, "01/02/2024", "missing_date"),
        (2, "02/30/2024", "03/01/2024", "bad_start_date"),
        (3, "01/01/2024", "last week", "bad_end_date"),
        (4, "01/02/2024", "01/01/2024", "start_after_end"),
    ]
    rows = [case[:3] for case in cases] + [(5, "1/1/2024", "1/1/2024")]
    assert_rows(requests.invalid_requests(frame(spark, REPORT_REQUEST, rows)), cases)


def test_run_sql_binds_parameters_to_prevent_sql_injection(spark):
    views.register_views(posts_with_tags(spark, [["it's"], ["other"]]))
    query = f"SELECT id FROM {views.TOPIC_POSTS_VIEW} WHERE topic = :topic"
    assert_rows(views.run_sql(spark, query, {"topic": "it's"}), [(0,)])
    assert_rows(views.run_sql(spark, query, {"topic": "x' OR '1' = '1"}), [])


@pytest.mark.parametrize("broadcast_limit", [40_000, 10**6])
def test_quote_cascades_resolves_deep_chains_and_returns_null_for_cycles(
    spark, broadcast_limit
):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_LIMIT_SETTING, broadcast_limit)
    chain = [(i, i - 1) for i in range(1, 700)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1003)]
    edge_cases = [(2000, None), (2001, 2000), (2001, 2005), (None, 1)]
    rows = [
        {"id": post_id, "quoted_status_id": parent_id}
        for post_id, parent_id in chain + cycles + edge_cases
    ]
    expected = [(node, 0, node, False) for node, _ in chain] + [
        (node, None, None, None) for node, _ in cycles
    ]
    assert_rows(quote_cascades(posts(spark, rows)), [*expected, (2001, 2000, 1, True)])
