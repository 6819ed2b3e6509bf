"""General-purpose DataFrame helpers."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import StructType

from driftwell.functions.syntax import quoted


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased with the given names."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_computed(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse a payload once
    per filter. Generator output is not inlined, so the expressions are wrapped in a single-row generator.
    """
    struct_fields = ", ".join(
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return frame.selectExpr("*", f"inline(array(struct({struct_fields})))")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).drop("id").to(schema.toNullable())


def report_frame(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few job status records. Unlike `createDataFrame`, this starts no Python workers."""
    records_col = from_json(
        lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    df = spark.range(1, numPartitions=1).select(inline(records_col))
    return df if records else df.limit(0)


def write_counted(
    frame: DataFrame,
    path: str,
    conditions: Sequence[str],
    partition_by: str | None = None,
    codec: str | None = None,
) -> list[int]:
    """Write a DataFrame to a new Parquet directory and count the rows matching each condition in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation,
        *named_columns(
            **{condition: f"count_if({condition})" for condition in conditions}
        ),
    )
    observed_df.write.parquet(path, partitionBy=partition_by, compression=codec)
    return [observation.get.get(condition, 0) for condition in conditions]


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality, keeping only the left side's join key columns."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())
