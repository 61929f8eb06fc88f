import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import element_at, size

from tagtide.functions.json_lines import normalize_json_values
from tagtide.functions.splits import id_bucket, is_training
from tagtide.functions.text import extract_terms, words
from tagtide.functions.times import (
    day_of,
    hour_of,
    parse_date,
    parse_post_time,
    parse_report_date,
    week_of,
)
from tagtide.operators.posts import flatten_lines
from tests.building import format_created_at, frame
from tests.comparing import assert_rows

NULL_POST = (None,) * 9


def test_parse_post_time_applies_offset_and_returns_null_for_invalid_input(spark):
    cases = [
        ("Tue Jan 02 03:04:05 +0900 2024", datetime(2024, 1, 1, 18, 4, 5)),
        ("Sun Dec 31 22:00:00 -0330 2023", datetime(2024, 1, 1, 1, 30)),
        ("Fri Jan 02 03:04:05 +0000 2024", datetime(2024, 1, 2, 3, 4, 5)),
        ("Thu Feb 29 00:00:00 +0000 2024", datetime(2024, 2, 29)),
        ("Fri Feb 30 10:15:00 +0000 2024", None),
        ("Wed Jan 10 23:59:60 +0000 2024", None),
        ("Wed Jan 10 24:00:00 +0000 2024", None),
        ("Wed Jan 10 08:30:00 +1900 2024", None),
        ("Wed Jnu 10 08:30:00 +0000 2024", None),
        ("Wed JAN 10 08:30:00 +0000 2024", None),
        ("Wed Jan 10 08:30:00 +0000 2024 ", None),
        ("2024-01-10T08:30:00Z", None),
        ("", None),
        (None, None),
    ]
    df = frame(spark, "created_at STRING", [(text,) for text, _ in cases])
    assert_rows(df.select("created_at", parse_post_time()), cases)


def test_day_week_and_hour_truncation_uses_utc(spark):
    timestamps = ["2024-01-07 23:59:59", "2024-01-08", "1969-12-31 23:30"]
    df = frame(
        spark,
        "created_at STRING",
        [(format_created_at(timestamp),) for timestamp in timestamps],
    )
    time_col = parse_post_time()
    expected = [
        (date(2024, 1, 7), date(2024, 1, 1), datetime(2024, 1, 7, 23)),
        (date(2024, 1, 8), date(2024, 1, 8), datetime(2024, 1, 8)),
        (date(1969, 12, 31), date(1969, 12, 29), datetime(1969, 12, 31, 23)),
    ]
    assert_rows(
        df.select(day_of(time_col), week_of(time_col), hour_of(time_col)), expected
    )


MALFORMED_DATES = [
    None,
    "",
    "2024-01-08",
    "15/01/2024",
    "02/30/2024",
    "01/08/24",
    " 01/08/2024",
    "1/8/2024' OR '1",
]


@pytest.mark.parametrize("text", MALFORMED_DATES)
def test_parse_date_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_parse_report_date_is_consistent_with_parse_date(spark):
    cases = [(text, parse_date(text)) for text in ("01/08/2024", "1/8/2024")]
    cases += [(text, None) for text in MALFORMED_DATES]
    assert cases[0][1] == date(2024, 1, 8)
    assert_rows(
        frame(spark, "day STRING", [(text,) for text, _ in cases]).select(
            "day", parse_report_date("day")
        ),
        cases,
    )


def test_tokenizes_text_into_words_and_terms(spark):
    text = "Hi, THE #Tag to\tab#cd x\u00a0y 😀😀 the\r\n@name https://l.example/a fish&amp;chips"
    df = frame(
        spark,
        "text STRING, user_description STRING",
        [(text, None), (None, "Über"), (None, None)],
    )
    trailing_tokens = ["@name", "https://l.example/a", "fish&amp;chips"]
    expected = [
        (
            ["hi,", "the", "#tag", "ab#cd", "x\u00a0y", "the", *trailing_tokens],
            ["hi", "the", "to", "fish", "chips"],
        ),
        (["über"], []),
        ([], []),
    ]
    assert_rows(df.select(words(), extract_terms("text")), expected)


def test_tokenization_does_not_truncate_long_text(spark):
    df = frame(
        spark,
        "text STRING, user_description STRING",
        [("word " * 50_000 + "x" * 50_000, "last")],
    )
    assert_rows(
        df.select(
            size(words()), element_at(extract_terms("text", "user_description"), -1)
        ),
        [(50_002, "last")],
    )


def test_train_test_split_uses_hash_of_64_bit_id(spark):
    cases = [
        (0, 5, True),
        (1, 1, True),
        (3, 7, False),
        (-1, 7, False),
        (2**63 - 1, 9, False),
        (None, None, True),
    ]
    ids_df = frame(spark, "id BIGINT", [case[:1] for case in cases])
    assert_rows(ids_df.select("id", id_bucket(), is_training()), cases)
    assert_rows(frame(spark, "id INT", [(3,)]).select(id_bucket()), [(7,)])


def test_flatten_returns_null_row_unless_line_is_single_json_object(spark):
    # Synthetic corrupt records.
    malformed_lines = [
        '{"id": 1, "text": "cut',
        '{"id": 1',
        '{"id": 1} trailing',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1}]}',
        '{"id": 1, "user": {"a": tru}, "text": "t"}',
        '{"id": 1, "x": NaN}',
        "{'id': 1}",
        '[{"id": 1}]',
        "null",
        '""',
        '{"id": 1}],"x":[1',
        '{"id": 1}],"closed":true} junk',
        '{"id": 1}],"posts":[{"id": 2}',
        '{"id": 1},{"text": "m"}],"x":[{}',
        '{"id": 1, "retweet_count": "100+", "x": [1,]}',
        "stream closed",
    ]
    lines_df = frame(
        spark, "line STRING", [(line,) for line in [*malformed_lines, "", " \t "]]
    )
    assert_rows(flatten_lines(lines_df), [NULL_POST] * len(malformed_lines))


def test_flatten_preserves_other_fields_on_type_mismatch(spark):
    line = (
        '{"retweet_count": "100+", "reply_count": 2.0, "place": "here", "id": 9223372036854775807,'
        ' "quoted_status": {"id": 5, "text": "inner"}, "quoted_status_id": {"a": [1]}, "text": "\\u00e9 &amp;\\n",'
        ' "entities": {"hashtags": [{"text": "a"}, null, {}, "bare", {"text": "é😀"}, {"text": ""}]},'
        ' "user": {"description": ""}}'
    )
    expected = (
        2**63 - 1,
        "é &amp;\n",
        None,
        None,
        ["a", None, None, None, "é😀", ""],
        "",
        None,
        None,
        None,
    )
    assert_rows(flatten_lines(frame(spark, "line STRING", [(line,)])), [expected])


def test_flatten_keeps_post_with_duplicate_key_and_type_mismatch(spark):
    line = '{"id": 3, "lang": "a", "lang": "b", "retweet_count": "100+"}'
    assert_rows(
        flatten_lines(frame(spark, "line STRING", [(line,)])), [(3, *NULL_POST[1:])]
    )


def test_lines_differing_only_in_values_normalize_identically(spark):
    lines = [
        json.dumps({"a:1,": f'x": {n}, \\', "b": [-n, n / 7, None, 2**63]})
        for n in range(500)
    ]
    # Synthetic corrupt records.
    malformed = ['{"a": 01}', '{"a": 1-2}', '{"a": "\\x"}', '{"a": 1.}']
    normalized_df = (
        frame(spark, "line STRING", [(line,) for line in lines + malformed])
        .select(normalize_json_values())
        .distinct()
    )
    assert_rows(
        normalized_df,
        [
            (text,)
            for text in [f'{{"a:1,": "", "b": [0, 0.5, null, {2**63}]}}', *malformed]
        ],
    )
