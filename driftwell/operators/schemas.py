"""The eight supported table types, and the rules for schema evolution across batches.

Schema evolution is additive only. Column names are compared case-sensitively, but since Spark resolves them
case-insensitively, a table cannot contain two names that differ only by case.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from driftwell.errors import SchemaConflictError
from driftwell.functions.names import fold_case
from driftwell.functions.times import from_epoch_nanos, to_utc_ntz

TABLE_TYPES = {
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}
_TYPE_NAMES = {data_type: name for name, data_type in TABLE_TYPES.items()} | {
    NullType(): "unknown"
}

# Allowed widening conversions, as (batch type, table type). Any type can also be promoted to string.
TYPE_PROMOTIONS = (
    ("int", "long"),
    ("int", "double"),
    ("long", "double"),
    ("float", "double"),
)


def type_name(data_type: DataType) -> str:
    """Return the table type name, "unknown" for an all-null column, or Spark's name for any other type."""
    return _TYPE_NAMES.get(data_type) or data_type.simpleString()


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its type name, in column order."""
    return {field.name: type_name(field.dataType) for field in schema}


def build_schema(columns: Iterable[tuple[str, str]]) -> StructType:
    """Build a schema of nullable columns from (name, table type) pairs."""
    return StructType(
        [StructField(name, TABLE_TYPES[dtype]) for name, dtype in columns]
    )


def is_compatible_type(batch_type: str, table_type: str) -> bool:
    """Return whether a column of `batch_type` can be loaded into a column of `table_type`."""
    return (
        batch_type in ("unknown", table_type)
        or table_type == "string"
        or (batch_type, table_type) in TYPE_PROMOTIONS
    )


def is_compatible_type_expr(batch_type: str, table_type: str) -> str:
    """Return the SQL equivalent of `is_compatible_type`, for checking many batches at once."""
    promotions = ", ".join(f"'{source}>{target}'" for source, target in TYPE_PROMOTIONS)
    return f"""({batch_type} IN ('unknown', {table_type}) OR {table_type} = 'string'
        OR concat({batch_type}, '>', {table_type}) IN ({promotions}))"""


def common_type(types: Collection[str]) -> str:
    """Return the narrowest table type compatible with all the given types."""
    return next(
        candidate
        for candidate in TABLE_TYPES
        if all(is_compatible_type(dtype, candidate) for dtype in types)
    )


@dataclass(frozen=True)
class SchemaDrift:
    """Schema differences between a batch and a table. New columns are in batch order, the others in table order."""

    new_columns: list[str]
    removed_columns: list[str]
    type_changes: dict[str, tuple[str, str]]

    @property
    def has_drift(self) -> bool:
        return any((self.new_columns, self.removed_columns, self.type_changes))


def detect_schema_drift(table: StructType, batch: StructType) -> SchemaDrift:
    """Compare batch and table schemas. Column order is ignored, and an all-null column is never a type change."""
    unmatched = column_types(batch)
    removed_columns, type_changes = [], {}
    for name, table_type in column_types(table).items():
        batch_type = unmatched.pop(name, None)
        if batch_type is None:
            removed_columns.append(name)
        elif batch_type not in (table_type, "unknown"):
            type_changes[name] = (table_type, batch_type)
    return SchemaDrift(list(unmatched), removed_columns, type_changes)


def evolve_schema(table: StructType, batch: StructType) -> StructType:
    """Return the table schema with the batch's new columns appended. Raise SchemaConflictError if incompatible."""
    columns = column_types(table)
    canonical_names = {fold_case(name): name for name in columns}
    for name, batch_type in column_types(batch).items():
        if canonical_names.setdefault(fold_case(name), name) != name:
            raise SchemaConflictError(
                f"Column {name!r} differs only by case from {canonical_names[fold_case(name)]!r}"
            )
        table_type = columns.setdefault(
            name, "string" if batch_type == "unknown" else batch_type
        )
        if not is_compatible_type(batch_type, table_type):
            raise SchemaConflictError(
                f"Column {name!r} is {table_type} in the table but {batch_type} in the batch"
            )
    return build_schema(columns.items())


def normalize_column_types(
    df: DataFrame, nanosecond_columns: Collection[str] = ()
) -> DataFrame:
    """Cast every column to a supported table type.

    Small integers are widened, zoned timestamps become UTC, nested values become JSON, binary becomes Base64 and
    any other unsupported type is cast to string. The longs in `nanosecond_columns` are read as epoch nanoseconds.
    """
    if not nanosecond_columns and all(
        field.dataType in _TYPE_NAMES for field in df.schema
    ):
        return df
    aliases = [f"_{index}" for index in range(len(df.columns))]
    cast_exprs = [
        (
            from_epoch_nanos(alias)
            if field.name in nanosecond_columns
            else _cast_to_table_type(alias, field.dataType)
        )
        for alias, field in zip(aliases, df.schema)
    ]
    return df.toDF(*aliases).selectExpr(*cast_exprs).toDF(*df.columns)


def _cast_to_table_type(column: str, data_type: DataType) -> str:
    match data_type:
        case ByteType() | ShortType():
            return f"cast({column} AS int)"
        case TimestampType():
            return to_utc_ntz(column)
        case BinaryType():
            return f"replace(base64({column}), '\\r\\n', '')"
        case ArrayType() | MapType() | StructType() | VariantType():
            return f"to_json({column}, map('timeZone', 'UTC'))"
    return column if data_type in _TYPE_NAMES else f"cast({column} AS string)"
