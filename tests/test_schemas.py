import base64
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from driftwell.errors import SchemaConflictError
from driftwell.operators.schemas import (
    SchemaDrift,
    common_type,
    evolve_schema,
    normalize_column_types,
    detect_schema_drift,
)
from driftwell.queries.tables import normalize_types
from driftwell.sources.dataset import dataset_path
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("spark")
schema = StructType.fromDDL


def test_drift_lists_added_missing_and_retyped_columns_in_order():
    drift = detect_schema_drift(
        schema("a long, b long, c string, d long"),
        schema("z int, d double, B long, a void"),
    )
    assert drift == SchemaDrift(["z", "B"], ["b", "c"], {"d": ("long", "double")})
    assert drift.has_drift


def test_drift_ignores_column_order():
    assert not detect_schema_drift(
        schema("a long, b string"), schema("b string, a long")
    ).has_drift


def test_schema_evolution_only_adds_columns():
    table_schema = schema("kept boolean, price double, note string, count long")
    batch_schema = schema("blank void, note date, price long, count int, added float")
    assert evolve_schema(table_schema, batch_schema) == schema(
        f"{table_schema.toDDL()}, blank string, added float"
    )


@pytest.mark.parametrize(
    "batch", ["id double", "id string", "ID long", "x long, X long"]
)
def test_incompatible_batch_raises_schema_conflict(batch):
    with pytest.raises(SchemaConflictError):
        evolve_schema(schema("id long"), schema(batch))


@pytest.mark.parametrize(
    ("types", "common"),
    [
        ({"int", "long"}, "long"),
        ({"long", "float"}, "double"),
        ({"long", "boolean"}, "string"),
        ({"date"}, "date"),
    ],
)
def test_common_type(types, common):
    assert common_type(types) == common


def test_normalization_serializes_decimals_binary_and_arrays_to_strings(spark):
    packet = bytes(range(200))
    input_row = (
        3,
        Decimal("3.700"),
        packet,
        ["größe 🌧", None],
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    )
    df = create_df(
        spark,
        "`a.b` tinyint, volts decimal(4,3), packet binary, flags array<string>, seen timestamp",
        [input_row, (None, None, b"", [], None), (None,) * 5],
    )
    expected_row = (
        3,
        "3.700",
        base64.b64encode(packet).decode(),
        '["größe 🌧",null]',
        datetime(2024, 3, 10, 2, 30),
    )
    assert_same_rows(
        normalize_column_types(df),
        [expected_row, (None, None, "", "[]", None), (None,) * 5],
    )
    assert [dtype for _, dtype in normalize_column_types(df).dtypes] == [
        "int",
        "string",
        "string",
        "string",
        "timestamp_ntz",
    ]


def test_normalized_readings_round_trip_to_source_values(spark, rough_lake):
    def format_coordinates(site: dict) -> str:
        return f"{site.get('latitude')} {site.get('longitude')}"

    def convert_row(row: dict, converters: dict) -> list:
        return [
            x if x is None or name not in converters else converters[name](x)
            for name, x in row.items()
        ]

    normalized_converters = {
        "battery_v": Decimal,
        "flags": lambda text: repr(json.loads(text)),
        "site": lambda text: format_coordinates(json.loads(text)),
        "packet": base64.b64decode,
    }
    source_converters = {
        "sent_ns": lambda nanos: datetime(1970, 1, 1)
        + timedelta(microseconds=nanos // 1000),
        "flags": repr,
        "site": format_coordinates,
        "uploaded_at": lambda timestamp: timestamp.astimezone(UTC).replace(tzinfo=None),
    }
    assert_same_rows(
        [
            convert_row(row.asDict(), normalized_converters)
            for row in normalize_types(spark, rough_lake).collect()
        ],
        [
            convert_row(row, source_converters)
            for row in pq.read_table(
                dataset_path(rough_lake, "sensor_data")
            ).to_pylist()
        ],
    )
