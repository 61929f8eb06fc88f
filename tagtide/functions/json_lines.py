"""Strict parsing of a collector's JSON lines."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from tagtide.schemas import LOOSE_POST, NESTED_POST

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "flagged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_STRING_BODY = r"""(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"""
_FRACTION = r"(?:0|[1-9]\d*+)(\.)\d++(?:[eE][+-]?\d++)?"
_NUMBER = (
    rf"(?<=[:,\[\s])-?(?:{_FRACTION}|0|[1-8]\d{{18}}|[1-9]\d{{0,17}})(?=[,\]}}\s])"
)
# Matches a valid field name (group 1), string value (quotes in groups 2 and 3) or number (decimal point in group 4).
_TOKEN = rf'("{_STRING_BODY}")(?=\s*:)|("){_STRING_BODY}(")|(?=[-\d]){_NUMBER}'
# Sentinel character that cannot appear unescaped in valid JSON.
_MARKER = "\x01"


def is_blank(line_col: str = "line") -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    text = col(line_col)
    return ~text.startswith("{") & ~text.rlike(r"\S")


def parse_raw_post(line_col: str = "line") -> Column:
    """Parse a line into a nested post struct; null unless the line is exactly one complete JSON object.

    A field with a type mismatch becomes null without affecting the other fields.

    By default, Spark's parser ignores anything after the first value and keeps the leading fields of a malformed
    object. The line is therefore wrapped in an envelope, as the first of two array elements. The array's name and
    its second element use a random marker, so the input cannot close the envelope or inject another.
    The few lines flagged as corrupt get a second, slower parse that distinguishes type mismatches from syntax errors.
    """
    marker = f"m{secrets.token_hex(8)}"
    envelope = concat(
        lit(f'{{"{marker}":['), line_col, lit(f',{{"text":"{marker}"}}]}}')
    )

    def parse_envelope(
        schema: str, is_valid: Callable[[Column], Column] = isnull
    ) -> Column:
        def extract_post(parsed: Column) -> Column:
            posts = parsed[marker]
            is_envelope_intact = (size(posts) == 2) & (get(posts, 1)["text"] == marker)
            return when(is_envelope_intact & is_valid(parsed["flagged"]), posts[0])

        return _evaluate_once(
            from_json(
                envelope,
                f"{marker} ARRAY<STRUCT<{schema}>>, flagged STRING",
                _JSON_OPTIONS,
            ),
            extract_post,
        )

    # Any JSON value can be read as a string, so this parse only flags syntax errors.
    is_well_formed = parse_envelope("text STRING").isNotNull()
    fallback_post = parse_envelope(LOOSE_POST, lambda _: is_well_formed)
    return coalesce(
        parse_envelope(NESTED_POST),
        _evaluate_once(fallback_post, _with_parsed_hashtags),
    )


def normalize_json_values(line_col: str = "line") -> Column:
    """Replace strings with "", 64-bit integers with 0 and decimals with 0.5 to reduce the number of distinct lines.

    Field names are preserved. Malformed lines remain malformed or become null.
    """
    normalized = regexp_replace(line_col, _TOKEN, f"$1$2$3$4{_MARKER}")
    for suffix, replacement in (('"', '"'), (".", "0.5"), ("", "0")):
        normalized = replace(normalized, lit(suffix + _MARKER), lit(replacement))
    return when(~col(line_col).contains(_MARKER), normalized)


def _with_parsed_hashtags(post: Column) -> Column:
    hashtags = transform(
        post["entities"]["hashtags"],
        lambda tag_json: from_json(tag_json, "text STRING"),
    )
    return post.withField("entities.hashtags", hashtags)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `func` references it."""
    return transform(array(value), func)[0]
