"""Near-duplicate clustering with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them afterwards.
2. Signatures are split into bands, and documents that share a band share a bucket.
3. Each document is compared with the first member of each of its buckets. That connects most of any cluster, however
   large, in time linear in its size.
4. A bucket that still spans several components may contain more matches. Its members are partitioned into bounded
   blocks, and blocks that share such a bucket are compared exhaustively, unless both are already in one component.

Each comparison checks the signatures and then verifies the match on the full sets, so there are no false positives.
Comparisons run in groups keyed by the `meeting` column. As in a hash join, each group has a build side held in memory
and a probe side (`is_guest`) streamed against it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagtide.llm.components import connected_components
from tagtide.llm.minhash import DocumentBlock, DocumentSketch, MinHash
from tagtide.llm.tasks import Columns, map_batches, with_text_columns
from tagtide.plans.checkpoints import Measured, checkpoint, write_table
from tagtide.plans.joins import LookupJoiner, lookup_join

DEFAULT_MINHASH = MinHash()

# Document weight is the shingle count plus a fixed overhead, capping a block at about 1M shingles or 1,000 documents.
BLOCK_WEIGHT, DOCUMENT_WEIGHT = 1_000_000, 1000
GUESTS_PER_MEETING = 128


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if the row has that id.
    A null, empty or blank text has no shingles and matches nothing. Rows that share an id are treated as one
    document, which can match on any of its texts. A row with a null id is not clustered: it has a null component
    and is kept. Ids must be integers, and other columns are ignored.
    """
    sketches, components = _cluster_documents(docs, minhash)
    return _with_component(sketches.select("doc_id", "n_shingles"), components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all their columns.

    Rows that share an id are deduplicated, keeping the one whose text sorts first.
    """
    sketches, components = _cluster_documents(docs, minhash)
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduped = lookup_join(
        rows, components.select(col("node").alias("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = checkpoint(
        sketches.groupBy("doc_id").count().where("count > 1").select("doc_id").dropna()
    )
    if duplicate_ids.rows:
        first_row = min_by("row", struct("row.text", to_json("row")))
        first_per_id = (
            lookup_join(deduped, duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
        deduped = lookup_join(deduped, duplicate_ids, "doc_id", "left_anti").union(
            first_per_id
        )
    return deduped.select("row.*")


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> tuple[DataFrame, Measured]:
    """Return a sketch per row and the component assignments, which omit the smallest id of each component."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "n_shingles BIGINT, fingerprint BINARY, signature BINARY"
    sketches = write_table(
        with_text_columns(
            texts, partial(_compute_sketches, minhash=minhash), schema
        ).drop("text")
    ).frame

    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    with_first_id = lookup_join(
        eligible, _find_duplicate_keys(eligible, "fingerprint"), "fingerprint", "left"
    )
    representatives = with_first_id.where("first IS NULL OR first = doc_id")
    band_starts = range(1, minhash.length + 1, minhash.band_rows)
    bands = ", ".join(
        f"xxhash64({start}, substring(signature, {start}, {minhash.band_rows}))"
        for start in band_starts
    )
    banded = representatives.selectExpr(
        "doc_id", "n_shingles", f"explode(array({bands})) AS bucket"
    )
    members = write_table(
        lookup_join(banded, _find_duplicate_keys(banded, "bucket"), "bucket")
    )

    candidates = lookup_join(
        texts,
        checkpoint(members.frame.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    ).distinct()
    with_sets = with_text_columns(
        candidates,
        partial(_compute_shingle_sets, minhash=minhash),
        "signature BINARY, shingles BINARY",
    )
    sets = write_table(with_sets.drop("text"))

    initial_edges = _verify_candidates(
        _assign_first_member_comparisons(members.frame), sets, minhash
    )
    components = connected_components(
        initial_edges.union(with_first_id.select("doc_id", "first"))
    )

    unresolved = _find_unresolved_members(members.frame, components)
    if unresolved.rows:
        merges = connected_components(
            _verify_candidates(
                _assign_block_comparisons(unresolved.frame), sets, minhash
            )
        )
        merge_mapping = merges.bounding(merges.frame.toDF("component", "merged"))
        remapped = lookup_join(components.frame, merge_mapping, "component", "left")
        components = components.bounding(
            remapped.selectExpr("node", "coalesce(merged, component) AS component")
        )
        components = components.union(merges)
    for table in (members, sets, unresolved):
        table.discard()
    return sketches, components


def _compute_sketches(texts: pa.Array, minhash: MinHash) -> Columns:
    sets = minhash.shingle_sets(texts)
    signatures = [row.tobytes() for row in minhash.signatures(sets)]
    return {
        "n_shingles": sets.sizes,
        "fingerprint": sets.fingerprints(),
        "signature": signatures,
    }


def _compute_shingle_sets(texts: pa.Array, minhash: MinHash) -> Columns:
    sets = minhash.shingle_sets(texts)
    return {
        "signature": [row.tobytes() for row in minhash.signatures(sets)],
        "shingles": sets.as_bytes(),
    }


def _find_duplicate_keys(df: DataFrame, key: str) -> Measured:
    """Return the keys that occur in multiple rows, with their smallest id (`first`) and row count (`size`)."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    return checkpoint(groups.where("size > 1"))


def _with_component(df: DataFrame, components: Measured) -> DataFrame:
    joined = lookup_join(
        df,
        components.select(col("node").alias("doc_id"), "component"),
        "doc_id",
        "left",
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _assign_first_member_comparisons(members: DataFrame) -> DataFrame:
    """Assign groups that compare a bucket's first member with the rest. Large buckets are salted into many groups."""
    pairs = (
        members.where("doc_id != first")
        .groupBy("doc_id", "first")
        .agg(F.max("size").alias("size"))
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("size") / GUESTS_PER_MEETING))
    assignments = pairs.select(
        xxhash64("first", salt).alias("meeting"),
        expr("stack(2, false, first, true, doc_id) AS (is_guest, doc_id)"),
    )
    return assignments.distinct().withColumn("component", col("doc_id"))


def _find_unresolved_members(members: DataFrame, components: Measured) -> Measured:
    """Return the members of buckets that span several components, with the most frequent component as `main`.

    Buckets of size two are skipped because their only pair has already been compared.
    """
    labeled = _with_component(members.where("size > 2"), components)
    main = min_by("component", struct(-col("count"), "component")).alias("main")
    buckets = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(main, count("*").alias("spanned"))
    )
    return write_table(
        lookup_join(
            labeled, checkpoint(buckets.where("spanned > 1").drop("spanned")), "bucket"
        )
    )


def _assign_block_comparisons(unsettled: DataFrame) -> DataFrame:
    """Assign groups that compare each block with the lower-weight blocks it shares an unresolved bucket with.

    Each document is in exactly one block, keyed by the main component of its largest bucket (`home`) and by whether
    it belongs to that component (`is_pure`). Its shingle set is therefore shuffled once per group, not once per band.
    Small probe blocks share a group, while a large one gets its own, so no task processes a whole cluster.
    """
    documents = checkpoint(
        unsettled.groupBy("doc_id", "component")
        .agg(
            max_by("main", struct("size", "bucket")).alias("home"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .withColumn("is_pure", col("component") == col("home"))
    ).frame
    weights = documents.groupBy("home", "is_pure").agg(
        F.sum(col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("weight") / BLOCK_WEIGHT)).alias("part")
    block_key = struct("weight", "home", "is_pure", salt).alias("block")
    with_weights = lookup_join(documents, checkpoint(weights), ["home", "is_pure"])
    doc_blocks = write_table(with_weights.select("doc_id", "component", block_key))

    bucket_blocks = lookup_join(
        unsettled, doc_blocks.select("doc_id", "block"), "doc_id"
    ).select("bucket", "main", "block")
    bucket_blocks = checkpoint(bucket_blocks.distinct())
    non_main_blocks = bucket_blocks.frame.where(
        "NOT (block.is_pure AND block.home = main)"
    )
    build_block = greatest("block", "other")
    probe_block = least("block", "other")
    group_key = xxhash64(
        build_block, when(probe_block["weight"] > BLOCK_WEIGHT / 4, probe_block)
    ).alias("meeting")
    group_blocks = (
        lookup_join(
            non_main_blocks,
            bucket_blocks.select("bucket", col("block").alias("other")),
            "bucket",
        )
        .where("NOT (block.is_pure AND other.is_pure AND block.home = other.home)")
        .select(
            group_key,
            build_block.alias("host"),
            explode(array("block", "other")).alias("block"),
        )
    )
    assignments = lookup_join(
        doc_blocks.frame, checkpoint(group_blocks.distinct()), "block"
    )
    return assignments.selectExpr(
        "meeting", "block != host AS is_guest", "doc_id", "component"
    )


def _with_shingle_sets(assignments: DataFrame, sets: Measured) -> DataFrame:
    """Join shingle sets to the group assignments, spreading skewed keys across tasks.

    The first member of a huge bucket is a hot key because it appears in each of the bucket's groups.
    The sets are never broadcast: executors need that memory for the comparisons.
    """
    return LookupJoiner(checkpoint(assignments).frame, "doc_id").join(
        sets, may_broadcast=False
    )


def _verify_candidates(
    assignments: DataFrame, sets: Measured, minhash: MinHash
) -> DataFrame:
    """Compare each group's build side with all documents in the group, and return edges between matching components."""
    sorted_df = (
        _with_shingle_sets(assignments, sets)
        .repartition("meeting")
        .sortWithinPartitions("meeting", "is_guest", "doc_id")
    )
    return map_batches(
        sorted_df.select("meeting", "is_guest", "component", "signature", "shingles"),
        partial(_compare_groups, minhash=minhash),
        "one BIGINT, other BIGINT",
    )


def _compare_groups(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[Columns]:
    """Yield a partition's edges, holding one group's build side in memory at a time and streaming its probe side."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch), strict=True)
    )
    edges = []
    for (_, is_probe), side_rows in groupby(rows, key=lambda row: row[:2]):
        members = (
            DocumentSketch(
                component,
                np.frombuffer(signature, np.uint8),
                np.frombuffer(shingles, np.uint64),
            )
            for *_, component, signature, shingles in side_rows
        )
        if not is_probe:
            build_block = DocumentBlock(minhash, list(members))
            edges += build_block.inner_links()
        else:
            edges += [
                (probe.component, other)
                for probe in members
                for other in build_block.join(probe)
            ]
    yield dict(
        zip(("one", "other"), np.array(edges, np.int64).reshape(-1, 2).T, strict=True)
    )
