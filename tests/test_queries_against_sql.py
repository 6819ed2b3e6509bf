"""Compare each query that has a SQL equivalent against its reference SQL, executed in DuckDB."""

import inspect
from importlib import resources

import pytest

from driftwell.queries import (
    load_expected_sql,
    feed,
    history,
    models,
    reports,
    tables,
    uploads,
)
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for module in (feed, history, models, reports, tables, uploads)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("driftwell.queries") / "sql" / f"{name}.sql").is_file()
]
QUERIES_WITH_ORDERED_WINDOWS = [
    "feed_outages",
    "load_history",
    "load_lateness",
    "read_as_of_snapshot",
    "revision_history",
    "sensor_vs_forecast",
]


@pytest.mark.usefixtures("thin_slices")
@pytest.mark.parametrize("name", QUERIES_WITH_ORDERED_WINDOWS)
def test_slicing_large_window_partitions_preserves_results(spark, rough_lake, name):
    assert_matches_sql(
        QUERIES[name](spark, rough_lake), load_expected_sql(name), rough_lake
    )
