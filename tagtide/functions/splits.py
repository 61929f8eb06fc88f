"""Deterministic splits by post id hash, so duplicates of a post always fall in the same split."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BUCKETS = 10
TRAINING_BUCKETS = 7

_ID_HASH = "bigint(hash(bigint(id)))"
_MIN_HASH = -(2**31)


def id_bucket(num_buckets: int = BUCKETS) -> Column:
    """Return the zero-based hash bucket of a post's id; null for a null id."""
    return expr(f"if(id IS NULL, NULL, int(abs({_ID_HASH}) % {num_buckets:d}))")


def is_training(
    num_training_buckets: int = TRAINING_BUCKETS, num_buckets: int = BUCKETS
) -> Column:
    """Check whether a post belongs to the training set.

    Posts with a null id are always used for training, since predictions cannot be joined back to them. So are ids
    that hash to -2**31, whose absolute value overflows 32 bits, to match splits computed with 32-bit arithmetic.
    """
    return expr(f"id IS NULL OR {_ID_HASH} = {_MIN_HASH}") | (
        id_bucket(num_buckets) < num_training_buckets
    )
