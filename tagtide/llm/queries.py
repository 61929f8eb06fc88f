"""Predefined queries that apply each operator to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
)

from tagtide.llm import (
    decontamination,
    line_rules,
    near_duplicates,
    packing,
    token_files,
    warc,
)
from tagtide.llm.minhash import MinHash
from tagtide.llm.quality_model import QualityClassifier
from tagtide.llm.token_counts import with_token_counts
from tagtide.llm.toxicity import ToxicityClassifier
from tagtide.plans.checkpoints import checkpoint, scratch_folder, write_table
from tagtide.plans.joins import lookup_join
from tagtide.queries.inputs import table_path

EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table."""
    return spark.read.parquet(table_path(data_dir, name))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Count each document's tokens, add one for the EOS token, and pack the documents into sequences."""
    return packing.pack_sequences(
        with_token_counts(docs).withColumn("n_tokens", col("n_tokens") + 1)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using word bigrams and a Jaccard threshold of 0.8."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a weakly supervised classifier, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return (
        QualityClassifier.train(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files, read them back, and return each document's position and token id checksum."""
    token_dir = scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, EOS_TOKEN_ID
    )
    stored_tokens = token_files.read_token_files(spark, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines and words removed by cleaning, and whether it is kept."""
    results = line_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return results.withColumn(
        "clean_chars", coalesce(length("clean_text"), lit(0))
    ).drop("text", "clean_text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files and read the records back, resolving each revisit to its original response payload."""
    archive_dir = scratch_folder(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    page_id = col(warc.PAGE_ID_HEADER).cast("long").alias("page_id")
    common_cols = [warc.PAGE_ID_HEADER, "record_type"]
    size = length("payload").cast("long").alias("payload_bytes")
    digest = sha1("payload").alias("payload_digest")

    responses = warc.read_warc(
        spark,
        archive_dir,
        [*common_cols, "record_id", "payload"],
        "record_type = 'response'",
    )
    responses = write_table(
        responses.select(page_id, size, digest, "record_type", "record_id")
    ).frame
    revisits = warc.read_warc(
        spark, archive_dir, [*common_cols, "refers_to"], "record_type = 'revisit'"
    )
    revisits = write_table(
        revisits.select(page_id, "record_type", col("refers_to").alias("record_id"))
    ).frame

    referenced = lookup_join(
        responses,
        checkpoint(revisits.select("record_id").distinct()),
        "record_id",
        "left_semi",
    )
    originals = checkpoint(
        referenced.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    return responses.unionByName(
        lookup_join(revisits, originals, "record_id", "left"), True
    ).drop("record_id")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split, which is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a classifier trained on confirmed toxic documents. Other labels only set the class prior."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    train_docs = docs.where(~is_held_out())
    toxic_docs = lookup_join(
        train_docs,
        checkpoint(labels.where("toxic = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    scored = ToxicityClassifier.train(toxic_docs, train_docs, prior).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching item and the position of the match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        docs.select("doc_id", "text"), benchmark
    ).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context window."""
    return with_token_counts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
