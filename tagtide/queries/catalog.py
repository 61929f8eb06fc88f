"""Look up and run the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.queries import (
    classifier,
    estimates,
    hashtags,
    networks,
    reports,
    standard,
    storage,
    streams,
)
from tagtide.sources.filesystem import check_paths
from tagtide.sources.posts import write_parquet

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        standard,
        storage,
        hashtags,
        reports,
        classifier,
        streams,
        networks,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring."""
    return "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a built-in query on a data directory and write its result as Parquet."""
    if name not in QUERIES:
        raise ValueError(f"There is no query {name!r}")
    check_paths(spark, data_dir, output_path)
    return write_parquet(QUERIES[name](spark, data_dir), output_path)
