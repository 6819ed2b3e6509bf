"""Streaming queries over raw weather data that maintain the hourly, daily, deduplicated raw and alert tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftwell.files import MEGABYTE
from driftwell.functions.times import parse_time
from driftwell.plans.alerts import update_alerts
from driftwell.plans.models import merge_hours, refresh_daily
from driftwell.plans.weather import LOCATION, RAW_TABLE, staged_hours
from driftwell.streaming.runner import BatchJob, Landing, start_stream
from driftwell.tables.merge import append_new_rows
from driftwell.tables.versions import BatchId
from driftwell.tables.warehouse import Warehouse

RAW_SCHEMA = """event_time string, temperature_2m double, relative_humidity_2m long, wind_speed_10m double,
    precipitation double, weather_code long, surface_pressure double, latitude double, longitude double,
    timezone string, fetched_at string"""
# A raw row takes 5-8 bytes in Parquet, so each task sorts about two million rows.
SPLIT_BYTES = 12 * MEGABYTE


def follow_latest_hours(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Upsert the latest revision for each location and hour into the hourly table."""

    def merge_batch(raw_df: DataFrame, batch_id: BatchId) -> None:
        merge_hours(warehouse, staged_hours(raw_df), batch_id)

    return _start_raw_stream(warehouse, landing, merge_batch)


def follow_daily_figures(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Incrementally refresh the hourly and daily tables."""

    def refresh_tables(raw_df: DataFrame, batch_id: BatchId) -> None:
        refresh_daily(warehouse, staged_hours(raw_df), batch_id)

    return _start_raw_stream(warehouse, landing, refresh_tables)


def follow_without_repeats(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Append incoming rows to the raw table, skipping exact duplicates of existing rows."""

    def append_batch(raw_df: DataFrame, batch_id: BatchId) -> None:
        day_expr = f"date({parse_time('event_time')})"
        append_new_rows(
            warehouse.table(RAW_TABLE),
            raw_df,
            day_expr,
            batch_id,
            shared=(*LOCATION, "fetched_at"),
        )

    return _start_raw_stream(warehouse, landing, append_batch)


def follow_alerts(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Raise alerts from incoming forecasts and retract those invalidated by a newer revision."""

    def refresh_alerts(raw_df: DataFrame, batch_id: BatchId) -> None:
        update_alerts(warehouse, raw_df, batch_id)

    return _start_raw_stream(warehouse, landing, refresh_alerts)


def _start_raw_stream(
    warehouse: Warehouse, landing: Landing, job: BatchJob
) -> StreamingQuery:
    return start_stream(
        warehouse.spark, landing, RAW_SCHEMA, job, split_bytes=SPLIT_BYTES
    )
