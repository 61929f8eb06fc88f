"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tagtide.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, salting_spark, data_dir, odd_dir, empty_dir
) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a query on small tables uses only one core."""
    datasets = {
        "sample": (spark, data_dir),
        "odd": (salting_spark, odd_dir),
        "empty": (spark.newSession(), empty_dir),
    }

    def compare(tables: str, name: str) -> None:
        (session, input_dir), (query, sql) = datasets[tables], QUERIES_WITH_SQL[name]
        assert_matches_sql(query(session, input_dir), input_dir, sql)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
