"""Type inference over every value of a column.

Each value maps to a type bit flag. Flags are combined with bitwise OR, which is order-independent, so the same
rules apply whether the values are stored in a single row or distributed across partitions.
"""

from driftwell.functions.numbers import is_long, is_number
from driftwell.functions.syntax import literal
from driftwell.functions.times import is_time, parse_time

_LONG = 1
_DOUBLE = 2
_BOOLEAN = 4
_TIME = 8
_TEXT = 16
_TYPES = {
    0: "unknown",
    _LONG: "long",
    _DOUBLE: "double",
    _LONG | _DOUBLE: "double",
    _BOOLEAN: "boolean",
    _TIME: "timestamp",
}

_BOOLEAN_TEXT = r"(?i)\A(?:true|false)\z"
# JSON column names that are eligible for timestamp inference.
_TIME_COLUMN_PATTERN = r"(?i)_at\z|_time\z|\Atimestamp|\A(?:date|datetime|modified)\z"


def is_time_column_name(name: str) -> str:
    """Check whether a column name matches the timestamp naming pattern."""
    return f"({name} RLIKE {literal(_TIME_COLUMN_PATTERN)})"


def csv_type_flags(value: str, infer_timestamp: str = "false") -> str:
    """Return the type flag for a CSV value. Timestamps are treated as strings unless `infer_timestamp` is true."""
    return f"""CASE WHEN {value} IS NULL THEN 0
        WHEN {is_number(value)} THEN IF({is_long(value)}, {_LONG}, {_DOUBLE})
        WHEN octet_length({value}) <= 5 AND {value} RLIKE {literal(_BOOLEAN_TEXT)} THEN {_BOOLEAN}
        WHEN {infer_timestamp} AND {is_time(value)} THEN {_TIME}
        ELSE {_TEXT} END"""


def json_type_flags(json_type: str, text: str, infer_timestamp: str) -> str:
    """Return the type flag for a JSON value. Quoted values are never inferred as numbers or booleans."""
    return f"""CASE {json_type}
        WHEN 'string' THEN IF({infer_timestamp} AND {is_time(text)}, {_TIME}, {_TEXT})
        WHEN 'number' THEN IF({is_long(text)}, {_LONG}, {_DOUBLE})
        WHEN 'missing' THEN 0
        WHEN 'boolean' THEN {_BOOLEAN}
        ELSE {_TEXT} END"""


def inferred_type(type_flags: str) -> str:
    """Return the narrowest type for the combined flags, or 'unknown' if the column has no non-null values."""
    map_entries = ", ".join(
        f"{mask}, '{type_name}'" for mask, type_name in _TYPES.items()
    )
    return f"coalesce(map({map_entries})[{type_flags}], 'string')"


def type_from_flags(type_flags: int) -> str:
    """Return the type name for flags collected to the driver, using the same rules as `inferred_type`."""
    return _TYPES.get(type_flags, "string")


def cast_to_type(text: str, type_name: str) -> str:
    """Cast a string to its inferred type."""
    if type_name == "unknown":
        return "NULL"
    if type_name == "timestamp":
        return parse_time(text)
    return f"cast({text} AS {type_name})"
