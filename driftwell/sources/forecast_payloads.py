"""Validate forecast service responses and flatten their parallel arrays.

A *responses* DataFrame has columns fetch_id (unique), location_id, fetched_at, http_status, error_text and payload.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from driftwell.functions import json_text
from driftwell.functions.numbers import to_double, to_long
from driftwell.functions.syntax import let, literal
from driftwell.functions.times import format_iso_timestamp
from driftwell.operators.frames import named_columns, with_computed
from driftwell.operators.placement import rebalance_scan

RESPONSES_SCHEMA = """fetch_id long, location_id long, fetched_at timestamp_ntz, http_status int, error_text string,
    payload string"""

# Hourly variables included in every request, mapped to their column types.
HOURLY_VARIABLES = {
    "temperature_2m": "double",
    "relative_humidity_2m": "long",
    "wind_speed_10m": "double",
    "precipitation": "double",
    "weather_code": "long",
    "surface_pressure": "double",
}
TIME_VARIABLE = "time"
FEED_COLUMNS = (
    *("fetch_id", "slot_no", "event_time"),
    *HOURLY_VARIABLES,
    *("latitude", "longitude", "timezone", "fetched_at"),
)

_PAYLOAD_SCHEMA_TEMPLATE = (
    "struct<latitude string, longitude string, timezone string, hourly {}>"
)

_REJECT_REASON_EXPR = f"""CASE
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
    WHEN forecast IS NULL THEN 'bad_json'
    WHEN {json_text.number_text("forecast.latitude")} IS NULL
        OR {json_text.number_text("forecast.longitude")} IS NULL THEN 'no_location'
    WHEN hourly IS NULL OR size(hourly) = 0 OR exists(map_values(hourly), series -> series IS NULL) THEN 'no_hourly'
    WHEN size(array_distinct(transform(map_values(hourly), series -> size(series)))) > 1 THEN 'ragged'
    WHEN size(map_values(hourly)[0]) = 0 THEN 'no_hours' END"""


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate responses, adding a rejection `reason` column that is null for valid ones.

    Valid responses also get grid_latitude and grid_longitude (the grid point returned by the service), timezone,
    hour_count and `hourly`, a map from variable name to tagged values (see `json_text`).
    """
    nested_expr = json_text.parse(
        "payload", _PAYLOAD_SCHEMA_TEMPLATE.format("map<string, array<string>>")
    )
    # Reparse payloads that do not match the nested schema one level at a time to determine the rejection reason.
    fallback_expr = let(
        "flat",
        json_text.parse("payload", _PAYLOAD_SCHEMA_TEMPLATE.format("string")),
        f"""IF(flat IS NULL, NULL, struct(
            flat.latitude AS latitude, flat.longitude AS longitude, flat.timezone AS timezone,
            transform_values({json_text.parse_object("flat.hourly")},
                (name, series) -> {json_text.elements("series")}) AS hourly))""",
    )
    parsed_df = with_computed(
        rebalance_scan(responses_df),
        forecast=f"IF(http_status BETWEEN 200 AND 299, coalesce({nested_expr}, {fallback_expr}), NULL)",
    )
    parsed_df = with_computed(
        parsed_df, hourly=json_text.deduplicate_keys("forecast.hourly")
    )
    return with_computed(parsed_df, reason=_REJECT_REASON_EXPR).select(
        *responses_df.columns,
        "reason",
        *named_columns(
            grid_latitude=f"IF(reason IS NULL, {cast_tagged_value('forecast.latitude', 'double')}, NULL)",
            grid_longitude=f"IF(reason IS NULL, {cast_tagged_value('forecast.longitude', 'double')}, NULL)",
            timezone=f"IF(reason IS NULL, coalesce({cast_tagged_value('forecast.timezone', 'string')}, 'UTC'), NULL)",
            hour_count="IF(reason IS NULL, size(map_values(hourly)[0]), 0)",
            hourly="IF(reason IS NULL, hourly, NULL)",
        ),
    )


def cast_tagged_value(value: str, data_type: str) -> str:
    """Build SQL that casts a tagged value to string, long or double, giving null on JSON type mismatch or overflow."""
    return _cast_text(_extract_text(value, data_type), data_type)


def explode_hourly_rows(
    parsed_df: DataFrame,
    extra_variables: Mapping[str, tuple[str, str]] | None = None,
    **metadata_exprs: str,
) -> DataFrame:
    """Explode each valid response into one raw row per hour, including its location and fetch time.

    `extra_variables` maps additional variables to (column name, type). Those of type string accept any JSON type.
    `metadata_exprs` defines additional columns as SQL expressions over the response.
    """
    default_variables = {TIME_VARIABLE: ("event_time", "string")} | {
        name: (name, data_type) for name, data_type in HOURLY_VARIABLES.items()
    }
    variables = default_variables | dict(extra_variables or {})
    series = ", ".join(
        f"coalesce(hourly[{literal(variable)}], array())" for variable in variables
    )
    valid_df = with_computed(
        parsed_df.filter("reason IS NULL"),
        stamp=f"concat({format_iso_timestamp('fetched_at')}, '+00:00')",
    )
    hourly_df = valid_df.selectExpr(
        "*", f"inline(arrays_zip(sequence(1, hour_count), {series}))"
    )
    text_exprs, column_exprs = [], {"fetch_id": "fetch_id", "slot_no": "`0`"}
    for index, (name, data_type) in enumerate(variables.values(), 1):
        value = f"`{index}`"
        accepts_any_type = data_type == "string" and index > len(default_variables)
        text_exprs.append(
            f"{json_text.text(value) if accepts_any_type else _extract_text(value, data_type)} AS text_{index}"
        )
        column_exprs[name] = _cast_text(f"text_{index}", data_type)
    column_exprs.update(
        latitude="grid_latitude",
        longitude="grid_longitude",
        timezone="timezone",
        fetched_at="stamp",
    )
    column_exprs |= metadata_exprs
    names = [
        *FEED_COLUMNS,
        *(name for name in column_exprs if name not in FEED_COLUMNS),
    ]
    return (
        hourly_df.selectExpr("*", *text_exprs)
        .selectExpr(*(column_exprs[name] for name in names))
        .toDF(*names)
    )


def unpivot_variables(parsed_df: DataFrame) -> DataFrame:
    """Unpivot all hourly variables of valid responses to long format, including unrecognized variables."""
    return (
        parsed_df.selectExpr(
            "*", f"coalesce(hourly['{TIME_VARIABLE}'], array()) AS times"
        )
        .selectExpr("*", "explode(hourly) AS (variable_name, series)")
        .filter(f"variable_name != '{TIME_VARIABLE}'")
        .selectExpr("*", "posexplode(arrays_zip(times, series)) AS (place, slot)")
        .selectExpr(
            "fetch_id",
            "variable_name",
            "place + 1 AS slot_no",
            f"{cast_tagged_value('slot.times', 'string')} AS event_time",
            f"{cast_tagged_value('slot.series', 'double')} AS reading",
            "grid_latitude AS latitude",
            "grid_longitude AS longitude",
            "fetched_at",
        )
    )


def _extract_text(value: str, data_type: str) -> str:
    if data_type == "boolean":
        return f"IF({value} IN ('true', 'false'), {value}, NULL)"
    return (
        json_text.string_text(value)
        if data_type == "string"
        else json_text.number_text(value)
    )


def _cast_text(text: str, data_type: str) -> str:
    converters = {
        "string": str,
        "long": to_long,
        "double": to_double,
        "boolean": "boolean({})".format,
    }
    return converters[data_type](text) if data_type in converters else "NULL"
