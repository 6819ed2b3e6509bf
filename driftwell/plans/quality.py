"""Data quality diagnostics for the model checks: invalid rows, duplicate slots and out-of-range values."""

from pyspark.sql import DataFrame

from driftwell.functions.numbers import finite_or_null
from driftwell.functions.times import parse_time
from driftwell.operators.frames import named_columns, with_computed, write_counted
from driftwell.operators.placement import rebalance_scan
from driftwell.operators.schemas import normalize_column_types
from driftwell.plans.weather import (
    EVENT_ID_EXPR,
    LOCATION,
    PLAUSIBLE_RANGES,
    RAW_SLOT_KEY,
    SLOT_KEY,
    all_not_null,
    cast_raw_rows,
)
from driftwell.session import unsorted_writes
from driftwell.tables.warehouse import Warehouse

QUARANTINE_TABLE = "audit:weather_quarantine"
CLEAN_TABLE = "staging.weather_clean"


def with_reject_reason(raw_df: DataFrame) -> DataFrame:
    """Add a `reason` column stating why a raw row would fail a model not-null check, or null if the row is valid."""
    reason_expr = f"""CASE WHEN event_time IS NULL THEN 'no_time'
        WHEN {parse_time("event_time")} IS NULL THEN 'bad_time'
        WHEN {finite_or_null("latitude")} IS NULL OR {finite_or_null("longitude")} IS NULL THEN 'no_location' END"""
    return with_computed(rebalance_scan(raw_df), reason=reason_expr)


def quarantine_invalid_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Split raw rows into a quarantine table and a clean table, and return the quarantined rows with reasons.

    A single partitioned write populates both tables. Models built from the clean table pass every declared check.
    """
    raw_df = normalize_column_types(raw_df)
    validated_df = with_reject_reason(raw_df)
    output_dir = warehouse.shared_folder()
    predicates = ["reason IS NULL", "reason IS NOT NULL"]
    with unsorted_writes(raw_df.sparkSession, len(predicates)):
        valid_count, invalid_count = write_counted(
            validated_df.selectExpr("*", "reason IS NULL AS passed"),
            output_dir,
            predicates,
            "passed",
        )
    quarantine_table = warehouse.table(QUARANTINE_TABLE)
    quarantine_table.replace_with(
        [f"{output_dir}/passed=false"] if invalid_count else [], validated_df.schema
    )
    warehouse.table(CLEAN_TABLE).replace_with(
        [f"{output_dir}/passed=true"] if valid_count else [], raw_df.schema
    )
    return quarantine_table.read()


def find_duplicate_event_ids(raw_df: DataFrame) -> DataFrame:
    """Return the event_ids that occur more than once before deduplication, with their row and load counts."""
    aggregations = named_columns(
        record_count="count(1)", load_count="count(DISTINCT snapshot_id)"
    )
    typed_df = cast_raw_rows(
        raw_df.select(*RAW_SLOT_KEY, "snapshot_id"), keep=["snapshot_id"]
    )
    counts_df = (
        typed_df.filter(all_not_null(SLOT_KEY)).groupBy(*SLOT_KEY).agg(*aggregations)
    )
    return counts_df.filter("record_count > 1").select(
        *named_columns(event_id=EVENT_ID_EXPR), "record_count", "load_count"
    )


def count_range_violations(hours: DataFrame) -> DataFrame:
    """Count null, below-range and above-range hourly values per day and metric."""
    count_exprs = ", ".join(
        f"""struct('{metric}' AS metric, count(1) AS row_count, count_if({metric} IS NULL) AS null_count,
            count_if({metric} < {low}) AS below_count, count_if({metric} > {high}) AS above_count)"""
        for metric, (low, high) in PLAUSIBLE_RANGES.items()
    )
    daily_counts_df = hours.groupBy("event_date").agg(
        *named_columns(tallies=f"array({count_exprs})")
    )
    return daily_counts_df.selectExpr("event_date", "inline(tallies)").selectExpr(
        "*", "below_count + above_count = 0 AS passed"
    )


def find_heavy_hitter_locations(
    raw_df: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Return the locations that account for at least `min_share` of the raw rows with a valid location.

    Partial aggregation shuffles only one count per location per task, so exact counts are cheap enough.
    """
    locations_df = raw_df.select(
        *named_columns(**{name: finite_or_null(name) for name in LOCATION})
    ).filter(all_not_null(LOCATION))
    counts_df = locations_df.groupBy(*LOCATION).agg(
        *named_columns(row_estimate="count(1)")
    )
    total_rows = counts_df.selectExpr("sum(row_estimate)").scalar()
    return counts_df.withColumn("total_rows", total_rows).filter(
        f"row_estimate >= total_rows * {min_share}"
    )
