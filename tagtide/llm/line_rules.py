"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too many words."""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tagtide.llm.tasks import Columns, with_text_columns
from tagtide.llm.words import WordHashes, count_bytes, split_words, segment_sums

# Maps lines and their word counts to a boolean mask of the lines that fail the rule.
LineRule = Callable[[pa.Array, np.ndarray], np.ndarray]

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_SENTENCE_END = r"""[.!?:…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_SYMBOL_RUN = r"[!?#*$%&<>=~^_]{2,}"
_MENU_SEPARATOR = r"\s[|>/»›·•](\s|$)"
# Common labels of buttons and navigation links.
_MENU_LABEL = (
    r"(?i)^\W*(home|menu|search|share|log ?in|sign (in|up)|read more|(next|previous)( page)?|back to top"
    r"|skip to (main )?content|page \d+ of \d+)\W*$"
)
# Boilerplate phrases that sites repeat on every page.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|uses? cookies|accept (all )?cookies|terms of (use|service)"
    r"|enable javascript|subscribe to our|follow us on|click here|lorem ipsum"
)


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def badly_punctuated(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag lines with no sentence-ending punctuation, or with more than one symbol run (`!!`, `###`) per four words."""
    return ~_matches(lines, _SENTENCE_END) | (
        4 * _count_matches(lines, _SYMBOL_RUN) > words
    )


def is_navigation(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag lines that are a button label, or a menu of three or more entries averaging at most three words each."""
    separators = _count_matches(lines, _MENU_SEPARATOR)
    return (
        (separators >= 2) & (words - separators <= 3 * (separators + 1))
    ) | _matches(lines, _MENU_LABEL)


def is_boilerplate(lines: pa.Array, words: np.ndarray) -> np.ndarray:
    """Flag lines of at most 30 words with a boilerplate phrase. Longer lines may be prose about such notices."""
    return (words <= 30) & _matches(lines, _BOILERPLATE_NOTICE)


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": badly_punctuated,
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_percent: int = 40,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the cleaned text, quality metrics and pass/fail flags to every row.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines never fail a rule.

    - `clean_text` is the text with failing lines removed. `n_<rule>_lines` counts those lines under the first
      rule that they fail, and `n_lost_words` counts their words.
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words
      in a repeated 5-gram) are computed on the original text.
    - `base_failed` flags a text that is too short or too repetitive, regardless of the line rules. `kept` is true if
      it is neither and loses at most `max_lost_percent` of its words.

    Null and empty texts have all counts 0 and are not kept. Each row is evaluated independently on its full text,
    including duplicates and rows with null ids, and no shuffle is needed.
    """
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lost_words",
    ]
    count_columns += [f"n_{name}_lines" for name in rules]
    schema = ", ".join(
        [*(f"{name} BIGINT" for name in count_columns), "clean_text STRING"]
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_text_columns(
        docs, partial(_compute_text_metrics, rules=dict(rules)), schema
    ).withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * col("n_lost_words") <= max_lost_percent * n_words),
        }
    )


def _compute_text_metrics(texts: pa.Array, rules: Mapping[str, LineRule]) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_counts = lines_by_doc.value_lengths().to_numpy()
    hashes, words_per_line = split_words(lines)
    words = WordHashes(hashes, segment_sums(words_per_line, line_counts))

    failed = np.zeros(len(lines), bool)
    failure_counts = {}
    for name, rule in rules.items():
        newly_failed = rule(lines, words_per_line) & (words_per_line > 0) & ~failed
        failure_counts[f"n_{name}_lines"] = segment_sums(newly_failed, line_counts)
        failed |= newly_failed
    lost_words = segment_sums(words_per_line * failed, line_counts)
    # Return null for unchanged texts to avoid serializing them back to the JVM.
    list_offsets = pa.array(
        np.append(0, np.cumsum(segment_sums(~failed, line_counts))), pa.int32()
    )
    clean_lines = pa.ListArray.from_arrays(
        list_offsets, lines.filter(~failed), mask=pa.array(lost_words == 0)
    )

    line_keys = (
        np.repeat(np.arange(len(texts)), line_counts) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = words_per_line > 0
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    symbol_counts, non_char_bytes = count_bytes(
        texts, SYMBOLS, _SPACES_AND_CONTINUATIONS
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.binary_length(texts).to_numpy() - non_char_bytes,
        "n_symbols": symbol_counts,
        "n_dup_lines": segment_sums(is_duplicate, line_counts),
        "n_repeat_words": segment_sums(
            words.in_repeated_window(REPEAT_WINDOW), words.counts
        ),
        "n_lost_words": lost_words,
        **failure_counts,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }
