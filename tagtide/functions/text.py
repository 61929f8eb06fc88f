"""Tokenization of post text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

MIN_WORD_LENGTH = 3
TEXT_COLUMNS = ("text", "user_description")

# Matches whole URL, mention and hashtag tokens with their leading whitespace, and HTML entities anywhere.
_MARKUP = r"\s(?:https?://|@|[^\s#]*+#)\S*+|&\w++;"
_TERM = r"[\p{L}\p{M}\p{N}]{2,}"


def _lower_text(*columns: str) -> Column:
    return lower(concat_ws(" ", *columns))


def words(min_length: int = MIN_WORD_LENGTH) -> Column:
    """Tokenize a post's text and user description into lowercase words, preserving order and duplicates.

    Splits on ASCII whitespace only: punctuation, '#' and non-breaking spaces remain part of the token.
    """
    return regexp_extract_all(
        _lower_text(*TEXT_COLUMNS), lit(rf"\S{{{min_length:d},}}"), 0
    )


def extract_terms(*columns: str) -> Column:
    """Extract distinct alphanumeric terms from the given text columns, excluding hashtags, URLs and mentions."""
    clean_text = regexp_replace(concat(lit(" "), _lower_text(*columns)), _MARKUP, " ")
    return array_distinct(regexp_extract_all(clean_text, lit(_TERM), 0))
