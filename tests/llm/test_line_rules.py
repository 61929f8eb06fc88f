from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import avg, col, lit

from tagtide.llm import queries
from tagtide.llm.line_rules import apply_quality_rules
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words_of

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(start, start + 5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_for_edge_cases(spark):
    repeated_prefix = "a b c d e x a b c d e "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a.\n\n \na.\na.\r\n \n a."),
        (20, random_text(1, 50_000)),
        (3, "one"),
    ]
    rows += [
        (21, repeated_prefix + random_text(2, 39)),
        (22, repeated_prefix + random_text(2, 38)),
        (23, random_text(3, 9)),
        (24, random_text(3, 10)),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows).withColumns({"n_words": lit("old"), "kept": lit(3)})
    )
    assert_rows(
        result_df.select(BASE_COLUMNS), [reference_base_metrics(*row) for row in rows]
    )
    assert_rows(
        result_df.where("doc_id >= 20 AND kept").select("doc_id"), [(20,), (21,), (24,)]
    )
    assert_rows(apply_quality_rules(documents(spark, [])), [])


def test_removes_failing_lines_and_rejects_documents_with_excessive_word_loss(spark):
    nav_line = "Home | About us | Shop | Contact"
    boilerplate_line = "© Nobody. All rights reserved."
    spam_line = "BUY!! NOW!! $$$ wow."
    long_policy_line = f"A privacy policy {' '.join(words_of(random_text(5, 40)))}"
    texts = [
        f"{nav_line}\n{random_text(1)}\n\n{spam_line}\n{random_text(2)}\nno sentence here\nBack to top\n{boilerplate_line}",
        "\n".join([nav_line, random_text(3, 12)]),
        "\n".join([nav_line, random_text(3, 11)]),
        f"{long_policy_line}\r\n« Oui », dit-il, « non ».",
        None,
    ]
    count_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_lost_words",
    ]
    assert_rows(
        apply_quality_rules(documents(spark, enumerate(texts))).select(
            "clean_text", *count_columns, "kept"
        ),
        [
            (f"{random_text(1)}\n\n{random_text(2)}", 2, 1, 2, 23, True),
            (random_text(3, 12), 1, 0, 0, 8, True),
            (random_text(3, 11), 1, 0, 0, 8, False),
            (texts[3], 0, 0, 0, 0, True),
            (None, 0, 0, 0, 0, False),
        ],
    )


def test_query_matches_reference_metrics_and_quality_labels(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    result_df = queries.line_rule_results(spark, data_dir)
    assert_rows(
        result_df.select(BASE_COLUMNS),
        [
            reference_base_metrics(row["doc_id"], row["text"])
            for row in docs.to_pylist()
        ],
    )
    labelled_df = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.05
