"""Test helpers for building small DataFrames and comparing results."""

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwell.sources.forecast_payloads import RESPONSES_SCHEMA
from driftwell.sources.uploads import UPLOADS_SCHEMA
from driftwell.streaming.weather import RAW_SCHEMA
from driftwell.tables.table import Table
from tests.lakes import connect

START_TIME = datetime(2024, 3, 1)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_raw_weather_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a raw weather DataFrame whose rows default to the same event time, location and fetch time."""
    defaults = {
        "event_time": "2024-03-01T05:00",
        "latitude": 48.26,
        "longitude": 17.94,
        "fetched_at": "2024-03-01",
    }
    return create_df(spark, RAW_SCHEMA, [defaults | row for row in rows])


def make_upload(upload_id: int, file_name: str, payload: str, **overrides) -> dict:
    """Build an upload record for the default table, received `upload_id` minutes after `START_TIME`."""
    defaults = dict.fromkeys(["target_namespace", "target_table", "content_type"])
    metadata = {
        "upload_id": upload_id,
        "received_at": START_TIME + timedelta(minutes=upload_id),
    }
    return (
        defaults | metadata | {"file_name": file_name, "payload": payload} | overrides
    )


def create_uploads_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, UPLOADS_SCHEMA, rows)


def make_forecast_payload(**hourly: list) -> str:
    """Build a two-hour JSON forecast payload, adding or overriding the given hourly arrays."""
    series = {
        "time": ["2024-03-01T00:00", "2024-03-01T01:00"],
        "temperature_2m": [3.5, 2.5],
    } | hourly
    return json.dumps({"latitude": 48.26, "longitude": 17.94, "hourly": series})


def responses(spark: SparkSession, *specs: str | dict, first_id: int = 0) -> DataFrame:
    """Create a DataFrame of responses one minute apart, each from a payload (HTTP 200) or a dict of column values."""
    rows = [
        {
            "fetch_id": fetch_id,
            "location_id": 1,
            "fetched_at": START_TIME + timedelta(minutes=fetch_id),
            "http_status": 200,
        }
        | (spec if isinstance(spec, dict) else {"payload": spec})
        for fetch_id, spec in enumerate(specs, first_id)
    ]
    return create_df(spark, RESPONSES_SCHEMA, rows)


def evaluate_expression(
    spark: SparkSession, expression: str, values: Iterable, dtype: str = "string"
) -> list:
    """Evaluate a SQL expression with each value as column `x` and return the results in input order."""
    rows = (
        create_df(spark, f"place int, x {dtype}", enumerate(values))
        .selectExpr("place", expression)
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row.place)]


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(name).orderBy(name).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(query)
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    assert_same_rows(actual, expected.fetchall())


def find_connected_components(cells: Iterable[tuple]) -> set[frozenset]:
    """Find connected components of adjacent grid cells, including diagonals, using flood fill."""
    unvisited, components = set(cells), set()
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            neighbors = unvisited.intersection(
                itertools.product(*((coord - 1, coord, coord + 1) for coord in cell))
            )
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Make the enclosed job fail after writing the table's data files but before committing them."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, *args) -> None:
        if table.name == table_name:
            raise InterruptedError("stopped by the test")
        original_commit(table, *args)

    with mock.patch.object(Table, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> list:
    """Return a sort key with nulls first and NaN last. Floats are rounded so nearly equal sums sort consistently."""
    rounded = (
        round(value + 1.234e-8, 6) if isinstance(value, float) else value
        for value in row
    )
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in rounded
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
