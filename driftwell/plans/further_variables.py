"""Map extra hourly variables, beyond the standard set, to raw table columns named after them.

Column types never change, and the column count is capped so that no source can widen a table indefinitely. Values
without a compatible column are stored as text in an overflow table, one row per value, so no data is lost.
"""

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from driftwell.functions import json_text
from driftwell.functions.names import fold_case
from driftwell.functions.syntax import literal
from driftwell.operators.frames import named_columns
from driftwell.sources.forecast_payloads import (
    FEED_COLUMNS,
    HOURLY_VARIABLES,
    TIME_VARIABLE,
    cast_tagged_value,
)
from driftwell.tables.versions import Version

MAX_TABLE_COLUMNS = 200

# Infers the narrowest column type that can hold a tagged `value`.
_VALUE_TYPE_EXPR = f"""CASE WHEN {cast_tagged_value("value", "double")} IS NOT NULL THEN 'double'
    WHEN value IN ('true', 'false') THEN 'boolean' WHEN value IS NOT NULL THEN 'string' END"""


class ExtraVariableMapping(NamedTuple):
    """The column name and type of each mapped variable, and whether any values remain unmapped."""

    columns: dict[str, tuple[str, str]]
    has_leftovers: bool


def map_extra_variables(parsed: DataFrame, table: Version) -> ExtraVariableMapping:
    """Map the extra variables in parsed responses to columns, prioritizing those present in the most responses."""
    existing_types = {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in (*FEED_COLUMNS, table.load_column)
    }
    aggregates = named_columns(
        responses="count_if(place = 0)",
        least_type="min(type)",
        greatest_type="max(type)",
    )
    variables = _explode_extra_values(parsed).groupBy("name").agg(*aggregates)
    is_new = ~col("name").isin(*existing_types)
    has_uppercase = expr("name != lower(name)")
    ranked = variables.orderBy(is_new, desc("responses"), has_uppercase, "name").take(
        MAX_TABLE_COLUMNS + len(existing_types)
    )

    used_names = {fold_case(name) for name in (*FEED_COLUMNS, *table.columns)} | {""}
    columns, has_unmapped = {}, False
    for name, _, *types in ranked:
        types = set(types) - {None}
        suffixed_name = f"{name}_{hashlib.sha256(name.encode()).hexdigest()[:6]}"
        column = (
            name
            if name in existing_types or fold_case(name) not in used_names
            else suffixed_name
        )
        if column in existing_types:
            columns[name] = column, existing_types.pop(column)
        elif (
            fold_case(column) not in used_names and len(used_names) <= MAX_TABLE_COLUMNS
        ):
            columns[name] = column, min(types) if len(types) == 1 else "string"
            used_names.add(fold_case(column))
        has_unmapped |= name not in columns or not (
            columns[name][1] == "string" or types <= {columns[name][1]}
        )
    return ExtraVariableMapping(dict(sorted(columns.items())), has_unmapped)


def get_unmapped_values(parsed: DataFrame, mapping: ExtraVariableMapping) -> DataFrame:
    """Return fetch_id, slot_no, variable_name and value_text for every value without a compatible column."""
    type_entries = ", ".join(
        f"{literal(name)}, '{dtype}'" for name, (_, dtype) in mapping.columns.items()
    )
    is_mapped = (
        f"coalesce(map({type_entries})[name] IN ('string', type), false)"
        if type_entries
        else "false"
    )
    unmapped_df = _explode_extra_values(parsed).filter(
        f"value IS NOT NULL AND NOT {is_mapped}"
    )
    output_columns = named_columns(
        slot_no="place + 1", variable_name="name", value_text=json_text.text("value")
    )
    return unmapped_df.select("fetch_id", *output_columns)


def _explode_extra_values(parsed: DataFrame) -> DataFrame:
    standard_names = ", ".join(
        literal(name) for name in (TIME_VARIABLE, *HOURLY_VARIABLES)
    )
    extra_variables = (
        f"map_filter(hourly, (name, series) -> name NOT IN ({standard_names}))"
    )
    return (
        parsed.selectExpr("fetch_id", f"explode({extra_variables}) AS (name, series)")
        .selectExpr("fetch_id", "name", "posexplode(series) AS (place, value)")
        .select("*", *named_columns(type=_VALUE_TYPE_EXPR))
    )
