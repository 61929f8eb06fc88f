"""From raw documents to packed training sequences: clean, filter, deduplicate, decontaminate and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents.parquet` and
`benchmark.parquet`. All stages except the last preserve the input columns, regardless of their names, and return
an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tagtide.llm.decontamination import flag_contaminated
from tagtide.llm.line_rules import apply_quality_rules
from tagtide.llm.near_duplicates import drop_near_duplicates
from tagtide.llm.quality_model import QualityClassifier
from tagtide.llm.queries import pack_documents, read_table
from tagtide.plans.checkpoints import write_table
from tagtide.session import start_session
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import write_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or lose too much text in cleaning.

    Null and empty texts are dropped. Duplicate rows get the same result. `n_chars`, if present, is recomputed
    when the text changes.
    """
    cleaned_row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField(
            "n_chars",
            when(expr("clean_text != text"), length).otherwise(col("row.n_chars")),
        )
    return _filter_docs(
        docs,
        lambda df: apply_quality_rules(df).where("kept").withColumn("row", cleaned_row),
    )


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on weak labels from the same documents.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    return _filter_docs(
        docs, lambda df: QualityClassifier.train(docs).score(df).where("kept")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with a null id or no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose own text contains a benchmark passage. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_docs(
        docs, lambda df: flag_contaminated(df, benchmark).where("NOT contaminated")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Null or empty text yields only the EOS id."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next.

    Each intermediate output is deleted once the next is written, so at most two extra copies of the corpus exist.
    """
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    result = write_table(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        previous_result = result
        result = write_table(stage(spark, result.frame, sf_dir))
        previous_result.discard()
    return result.frame


def _filter_docs(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` with the input columns nested in a `row` struct, so columns it adds cannot overwrite them."""
    return filter_fn(docs.select("doc_id", "text", struct("*").alias("row"))).select(
        "row.*"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_path", help="folder for the places of all pieces, as Parquet"
    )
    args, spark = parser.parse_args(), start_session()
    check_paths(spark, args.data_dir, args.output_path)
    write_parquet(run(spark, args.data_dir), args.output_path)


if __name__ == "__main__":
    main()
