"""Declarative data quality checks. Failed checks are reported as rows rather than raised as exceptions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame

from driftwell.functions.syntax import literal, quoted
from driftwell.operators.frames import named_columns


@dataclass(frozen=True)
class Check:
    """A column check: `not_null` counts null rows; `unique` counts non-null values that occur more than once."""

    relation: str
    column: str
    kind: Literal["not_null", "unique"]

    def __post_init__(self):
        if self.kind not in ("not_null", "unique"):
            raise ValueError(f"Unknown kind of check: {self.kind}")


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count. A relation's not-null checks run in a single pass."""
    reports = []
    for name, df in relations.items():
        relation_checks = [check for check in checks if check.relation == name]
        null_exprs = {
            check: f"count_if({quoted(check.column)} IS NULL)"
            for check in relation_checks
            if check.kind == "not_null"
        }
        if null_exprs:
            reports.append(_aggregate_failures(df, null_exprs))
        for check in relation_checks:
            if check.kind == "unique":
                counts_df = df.groupBy(
                    *named_columns(value=quoted(check.column))
                ).count()
                reports.append(
                    _aggregate_failures(
                        counts_df, {check: "count_if(value IS NOT NULL AND count > 1)"}
                    )
                )
    return reduce(DataFrame.union, reports).selectExpr("*", "failures = 0 AS passed")


def _aggregate_failures(df: DataFrame, failure_exprs: Mapping[Check, str]) -> DataFrame:
    result_structs = ", ".join(
        f"""struct({literal(check.relation)} AS relation_name, {literal(check.column)} AS column_name,
            {literal(check.kind)} AS check_name, {count_expr} AS failures)"""
        for check, count_expr in failure_exprs.items()
    )
    return df.agg(*named_columns(results=f"array({result_structs})")).selectExpr(
        "inline(results)"
    )
