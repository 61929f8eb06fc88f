"""Apply a packing plan to stored token ids to build padded training sequences."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
)

from tagtide.llm.packing import DEFAULT_COSTS, pack_sequences
from tagtide.plans.checkpoints import write_table
from tagtide.plans.joins import lookup_join

ID_BYTES = 4


def build_training_sequences(
    docs: DataFrame, pad_id: int, costs: Mapping[int, float] = DEFAULT_COSTS
) -> DataFrame:
    """Pack the documents returned by `token_files.read_token_files` into padded token sequences.

    Returns one row per sequence: `sequence_id`, `capacity`, `n_tokens` (excluding padding), `ids` (`capacity`
    little-endian uint32 values), and the ordered `doc_ids` and `offsets` of its segments. Attention resets at
    each offset.

    Documents are keyed by their `start` offset in the stream, so null and duplicate document ids are packed normally.
    Every token appears exactly once, and empty input produces no sequences. Other columns are ignored.
    """
    if not 0 <= pad_id < 1 << 32:
        raise ValueError("The padding id must be an unsigned 32-bit number")
    plan = pack_sequences(docs.select(col("start").alias("doc_id"), "n_tokens"), costs)
    assignments = write_table(
        plan.where("n_tokens > 0").withColumnRenamed("doc_id", "start")
    )

    ids = substring(
        "ids", ID_BYTES * col("token_start") + 1, ID_BYTES * col("n_tokens")
    ).alias("ids")
    # The size of each collected list is bounded by the sequence capacity.
    segments = sort_array(
        collect_list(struct("sequence_offset", "doc_id", "ids"))
    ).alias("pieces")
    packed_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        lookup_join(docs.select("doc_id", "start", "ids"), assignments, "start")
        .withColumn("ids", ids)
        .groupBy("sequence_id", "capacity", col("sequence_tokens").alias("n_tokens"))
        .agg(segments)
        .select(
            "sequence_id",
            "capacity",
            "n_tokens",
            rpad(packed_ids, ID_BYTES * col("capacity"), padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.sequence_offset").alias("offsets"),
        )
    )
