"""Null-safe arithmetic helpers that return 0 for empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or 0 if the denominator is 0 or null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally only for rows matching `where`; 0 if there are none."""
    values = col(values) if isinstance(values, str) else values
    return coalesce(F.sum(values if where is None else when(where, values)), lit(0))
