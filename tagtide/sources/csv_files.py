"""Read and write CSV with a header and RFC 4180 quoting, so that any string round-trips unchanged.

Null is written as an empty field, and the empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagtide.plans.ranking import Order
from tagtide.sources.filesystem import overwrite_writer

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with one CSV file per partition."""
    overwrite_writer(df, path).save(format="csv", **_DIALECT)


def write_sorted_report(report: DataFrame, path: str, sort_order: Order) -> None:
    """Overwrite `path` with a single sorted CSV file. Intended for reports with a few rows per country."""
    write_csv(report.repartition(1).sortWithinPartitions(*sort_order), path)


def write_partitioned_report(
    reports: DataFrame, path: str, partition_col: str, sort_order: Order
) -> None:
    """Overwrite `path` with CSV partitioned by `partition_col`, with one sorted file per partition directory."""
    sorted_df = reports.repartition(partition_col).sortWithinPartitions(
        partition_col, *sort_order
    )
    overwrite_writer(sorted_df, path).partitionBy(partition_col).save(
        format="csv", **_DIALECT
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by this module. Columns are matched to the schema by position."""
    # Spark replaces unquoted empty fields with `nullValue`, then converts every field equal to it to null.
    # A random sentinel will not occur in the data, so no string, empty or not, is mistaken for null.
    options = {"multiLine": "true", "nullValue": uuid.uuid4().hex, **_DIALECT}
    # With this option's default value, the parser drops NUL characters in quoted fields.
    options["charToEscapeQuoteEscaping"] = '"'
    return spark.read.schema(schema).options(**options).csv(path)
