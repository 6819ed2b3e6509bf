"""Build the weather models, by full refresh or incrementally, and run their data quality checks."""

from pyspark.sql import DataFrame

from driftwell.functions.syntax import struct_of
from driftwell.operators.checks import Check, run_checks
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import group_by_key, keep_latest
from driftwell.operators.placement import repartition_by_key_range
from driftwell.plans.weather import (
    EVENT_ID_EXPR,
    HOUR_KEY,
    REVISION_ORDER,
    SLOT_KEY,
    all_not_null,
    aggregate_daily,
    latest_hours,
    staged_hours,
    cast_raw_rows,
)
from driftwell.session import run_concurrently, stored_briefly
from driftwell.tables.merge import merge_day_partitions
from driftwell.tables.versions import BatchId, Day
from driftwell.tables.warehouse import Warehouse

SOURCE_VIEW = "raw_weather_events"
STAGING_VIEW = "stg_weather"
DAILY_VIEW = "fct_weather_daily"

DAILY_TABLE = "marts.fct_weather_daily"
CHECK_RESULTS_TABLE = "audit:check_results"
IMPORT_REJECTS_TABLE = "audit:import_rejects"
# These two tables are partitioned by day and updated incrementally, whereas each full build overwrites DAILY_TABLE.
HOURLY_TABLE = "staging.weather_hourly"
LIVE_DAILY_TABLE = "marts.weather_daily_live"

MODEL_CHECKS = (
    Check("weather_events", "event_time", "not_null"),
    Check(STAGING_VIEW, "event_id", "not_null"),
    Check(STAGING_VIEW, "event_id", "unique"),
    Check(STAGING_VIEW, "event_ts", "not_null"),
    Check(STAGING_VIEW, "event_date", "not_null"),
    Check(DAILY_VIEW, "event_date", "not_null"),
    Check(DAILY_VIEW, "latitude", "not_null"),
    Check(DAILY_VIEW, "longitude", "not_null"),
    Check(DAILY_VIEW, "hourly_records", "not_null"),
)


def publish_staging(raw_df: DataFrame) -> DataFrame:
    """Register the raw rows and the staging model as temporary views. Idempotent."""
    raw_df.createOrReplaceTempView(SOURCE_VIEW)
    hourly_df = staged_hours(raw_df)
    hourly_df.createOrReplaceTempView(STAGING_VIEW)
    return hourly_df


def build_models(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Publish the staging view, overwrite the daily table, and return it in descending date order."""
    return _publish_daily(warehouse, publish_staging(raw_df)).orderBy(
        "event_date", ascending=False
    )


def build_and_check_models(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Build both models, run MODEL_CHECKS and store the results. Failed checks do not roll back the build."""
    results_table = warehouse.table(CHECK_RESULTS_TABLE)
    # The staged data is much smaller than the raw data, so materialize it instead of recomputing it for the checks.
    with stored_briefly(publish_staging(raw_df)) as hourly_df:
        relations = {
            "weather_events": raw_df,
            STAGING_VIEW: hourly_df,
            DAILY_VIEW: _publish_daily(warehouse, hourly_df),
        }
        results_table.overwrite(run_checks(relations, MODEL_CHECKS))
    return results_table.read()


def merge_hours(
    warehouse: Warehouse, hourly_df: DataFrame, batch: BatchId | None = None
) -> list[Day]:
    """Upsert staged rows into the hourly table and return the day partitions to refresh.

    A row is replaced only by one higher in REVISION_ORDER, so out-of-order, late and duplicate input is safe.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return keep_latest(df, HOUR_KEY, REVISION_ORDER)

    table = warehouse.table(HOURLY_TABLE)
    return merge_day_partitions(
        table,
        hourly_df,
        HOUR_KEY,
        deduplicate,
        "event_date",
        batch,
        derived={"event_id": EVENT_ID_EXPR},
    )


def refresh_daily(
    warehouse: Warehouse, hourly_df: DataFrame, batch: BatchId | None = None
) -> list[Day]:
    """Upsert staged rows into the hourly table, then recompute the daily aggregates for the affected days.

    Each day is recomputed in full, since a revised hour can lower a maximum.
    """
    affected_days = merge_hours(warehouse, hourly_df, batch)
    daily_df = aggregate_daily(warehouse.table(HOURLY_TABLE).read(affected_days))
    warehouse.table(LIVE_DAILY_TABLE).replace_days(daily_df, "event_date", batch)
    return affected_days


def backfill(warehouse: Warehouse, imports_df: DataFrame) -> None:
    """Upsert manual imports into the hourly table. Rows without a valid time and location go to a rejects table."""
    # Replace null times with an unparsable string so that cast_raw_rows keeps those rows for the rejects table.
    prepared_df = imports_df.selectExpr("*", "struct(*) AS as_imported").fillna(
        {"event_time": ""}
    )
    typed_df = cast_raw_rows(prepared_df, keep=["as_imported"])
    rejected_df = typed_df.filter(f"NOT ({all_not_null(SLOT_KEY)})").selectExpr(
        "as_imported.*", "IF(event_ts IS NULL, 'bad_time', 'no_location') AS reason"
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(IMPORT_REJECTS_TABLE).append(rejected_df),
            lambda: merge_hours(
                warehouse, latest_hours(typed_df.filter(all_not_null(SLOT_KEY)))
            ),
        ],
    )


def with_merge_action(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Label each row of the hourly table as inserted, updated or unchanged relative to an earlier snapshot."""
    current_df, previous_df = (
        df.select(*HOUR_KEY, *REVISION_ORDER) for df in (after_df, before_df)
    )
    combined_df = current_df.selectExpr("*", "false AS is_earlier").union(
        previous_df.selectExpr("*", "true AS is_earlier")
    )
    revision_expr = f"max({struct_of(REVISION_ORDER)})"
    aggregations = named_columns(
        earlier=f"{revision_expr} FILTER (WHERE is_earlier)",
        later=f"{revision_expr} FILTER (WHERE NOT is_earlier)",
    )
    comparison_df = (
        group_by_key(repartition_by_key_range(combined_df, HOUR_KEY), HOUR_KEY)
        .agg(*aggregations)
        .filter("later IS NOT NULL")
    )
    action_expr = "CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = later THEN 'unchanged' ELSE 'updated' END"
    # Recompute event_id, since carrying it through would double the shuffle size.
    labelled_df = comparison_df.select(
        *HOUR_KEY,
        "later.*",
        *named_columns(event_id=EVENT_ID_EXPR, merge_action=action_expr),
    )
    return labelled_df.select(*after_df.columns, "merge_action")


def _publish_daily(warehouse: Warehouse, hourly_df: DataFrame) -> DataFrame:
    table = warehouse.table(DAILY_TABLE)
    table.overwrite(aggregate_daily(hourly_df))
    daily_df = table.read()
    daily_df.createOrReplaceTempView(DAILY_VIEW)
    return daily_df
