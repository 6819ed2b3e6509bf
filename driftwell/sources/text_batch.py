"""Shared helpers for readers that load all columns as strings before casting them."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftwell.errors import EmptyBatchError
from driftwell.functions.inference import type_from_flags, cast_to_type
from driftwell.operators.schemas import evolve_schema, build_schema


class TextRows(NamedTuple):
    """A DataFrame of string columns and a mapping of column names to type inference flags, in the same order."""

    rows: DataFrame
    evidence: dict[str, int]


def positional_column_names(count: int) -> list[str]:
    """Return placeholder column names, since source column names may contain any character."""
    return [f"_c{index}" for index in range(count)]


def build_typed_batch(
    parts: Sequence[TextRows], type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Union the parts by column name, casting to `type_overrides` or else the narrowest types that fit all values.

    Columns with no values become untyped nulls. Raises if there are no columns or two names differ only by case.
    """
    type_flags = {}
    for part in parts:
        for name, flags in part.evidence.items():
            type_flags[name] = type_flags.get(name, 0) | flags
    if not type_flags:
        raise EmptyBatchError("The batch has no columns")
    evolve_schema(StructType(), build_schema((name, "string") for name in type_flags))
    types = {
        name: (type_overrides or {}).get(name) or type_from_flags(flags)
        for name, flags in type_flags.items()
    }

    def cast_columns(part: TextRows) -> DataFrame:
        aliases = dict(zip(part.evidence, positional_column_names(len(part.evidence))))
        cast_exprs = (
            cast_to_type(aliases.get(name, "string(NULL)"), data_type)
            for name, data_type in types.items()
        )
        return part.rows.toDF(*aliases.values()).selectExpr(*cast_exprs).toDF(*types)

    return reduce(DataFrame.union, map(cast_columns, parts))
