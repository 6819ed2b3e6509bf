"""Weather models: typed raw revisions, deduplicated hourly records and daily aggregates.

A *slot* is one forecast time at one location. The feed fetches each slot many times, and every fetch produces a
new revision of that slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from driftwell.functions import numbers, times
from driftwell.operators.frames import named_columns, with_computed
from driftwell.operators.latest import keep_latest
from driftwell.operators.placement import rebalance_for_sort

RAW_TABLE = "raw.weather_events"

# Hourly metrics and their data types. The order matters: it is used to break ties between revisions.
METRICS = {
    "temperature_2m": "double",
    "relative_humidity_2m": "long",
    "wind_speed_10m": "double",
    "precipitation": "double",
    "surface_pressure": "double",
    "weather_code": "long",
}
# Physically plausible ranges (inclusive), in degrees Celsius, %, km/h, mm, hPa and WMO code respectively.
PLAUSIBLE_RANGES = {
    "temperature_2m": (-90, 60),
    "relative_humidity_2m": (0, 100),
    "wind_speed_10m": (0, 500),
    "precipitation": (0, 500),
    "surface_pressure": (300, 1100),
    "weather_code": (0, 99),
}

LOCATION = ("latitude", "longitude")
SLOT_KEY = ("event_ts", *LOCATION)
RAW_SLOT_KEY = ("event_time", *LOCATION)
DAY_KEY = ("event_date", *LOCATION)
# Identifies a slot, with columns in the hourly table's sort order.
HOUR_KEY = (*DAY_KEY, "event_ts")
REVISION_ORDER = ("fetched_at", *METRICS, "timezone")
TYPED_COLUMNS = ("event_ts", *METRICS, *LOCATION, "timezone", "fetched_at")

DAILY_MEASURES = {
    "max_temperature_2m": "max(temperature_2m)",
    "min_temperature_2m": "min(temperature_2m)",
    "avg_temperature_2m": "avg(temperature_2m)",
    "avg_humidity": "avg(relative_humidity_2m)",
    "max_wind_speed": "max(wind_speed_10m)",
    "total_precipitation": "sum(precipitation)",
    "avg_surface_pressure": "avg(surface_pressure)",
    "hourly_records": "count(1)",
    "last_fetched_at": "max(fetched_at)",
}

EVENT_ID_EXPR = f"""md5(concat(cast(event_ts AS string),
    '|', {numbers.format_decimal("latitude")}, '|', {numbers.format_decimal("longitude")}))"""


def all_not_null(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def is_plausible(metric: str, value: str | None = None) -> str:
    """Build a SQL predicate that checks `value` (by default the metric's column) against the metric's plausible range."""
    low, high = PLAUSIBLE_RANGES[metric]
    return f"({value or metric} BETWEEN {low} AND {high})"


def cast_raw_rows(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw rows to the model's schema, accepting both string and typed source columns.

    Rows with a null event_time are dropped. Other invalid values and missing source columns become null, and
    the row is retained. Extra raw columns are dropped unless listed in `keep`.
    """
    source_types = {field.name: field.dataType for field in raw.schema}
    with_timestamps = with_computed(
        rebalance_for_sort(
            raw.filter("event_time IS NOT NULL"),
            [name for name in RAW_SLOT_KEY if name in source_types],
        ),
        _event_ts=_to_timestamp_expr("event_time", source_types["event_time"]),
        _fetched_at=_to_timestamp_expr("fetched_at", source_types.get("fetched_at")),
    )
    return with_timestamps.selectExpr(
        "_event_ts AS event_ts",
        *(
            f"{_to_number_expr(name, source_types.get(name), dtype)} AS {name}"
            for name, dtype in METRICS.items()
        ),
        # Adding zero normalizes -0.0 to 0.0, so both produce the same location key.
        *(
            f"{_to_number_expr(name, source_types.get(name), 'double')} + 0D AS {name}"
            for name in LOCATION
        ),
        f"cast({'timezone' if 'timezone' in source_types else 'NULL'} AS string) AS timezone",
        "_fetched_at AS fetched_at",
        *keep,
    )


def latest_hours(typed_rows: DataFrame) -> DataFrame:
    """Deduplicate to the full row of each slot's latest revision, adding a deterministic event_id and event_date."""
    return with_event_id_and_date(
        keep_latest(typed_rows.select(*TYPED_COLUMNS), SLOT_KEY, REVISION_ORDER)
    )


def with_event_id_and_date(typed_rows: DataFrame) -> DataFrame:
    """Add the event_id and event_date columns, both derived from the slot key."""
    return typed_rows.select(
        "*", *named_columns(event_id=EVENT_ID_EXPR, event_date="cast(event_ts AS date)")
    )


def staged_hours(raw: DataFrame) -> DataFrame:
    """Build the staging model by casting raw rows and deduplicating them to one row per slot."""
    return latest_hours(cast_raw_rows(raw))


def aggregate_daily(hours: DataFrame) -> DataFrame:
    """Build the daily model, with one row per day and location. Null keys form their own groups."""
    return hours.groupBy(*DAY_KEY).agg(*named_columns(**DAILY_MEASURES))


def _to_timestamp_expr(column: str, source_type: DataType | None) -> str:
    match source_type:
        case None:
            return "cast(NULL AS timestamp_ntz)"
        case TimestampType():
            return times.to_utc_ntz(column)
        case TimestampNTZType() | DateType():
            return f"cast({column} AS timestamp_ntz)"
    return times.parse_time(f"cast({column} AS string)")


def _to_number_expr(column: str, source_type: DataType | None, kind: str) -> str:
    match source_type:
        case None:
            return f"cast(NULL AS {kind})"
        case IntegralType():
            return f"cast({column} AS {kind})"
        case NumericType():
            return (
                numbers.to_long(column) if kind == "long" else numbers.to_double(column)
            )
    string_expr = f"cast({column} AS string)"
    return (
        numbers.parse_long(string_expr)
        if kind == "long"
        else numbers.parse_double(string_expr)
    )
