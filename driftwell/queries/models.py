"""Queries for the staging and daily models: full builds, incremental merges and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftwell.functions.times import timestamp_literal
from driftwell.operators.frames import join_null_safe
from driftwell.plans import models, quality, retraction, revisions
from driftwell.plans.weather import DAY_KEY, RAW_TABLE, staged_hours, cast_raw_rows
from driftwell.sources.dataset import dataset_path, read_dataset, read_log
from driftwell.sources.forecast_payloads import explode_hourly_rows, parse_responses
from driftwell.tables.history import loads_as_of_time
from driftwell.tables.warehouse import Warehouse


def weather_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the stg_weather view: the latest typed revision per forecast hour and location."""
    return models.publish_staging(read_dataset(spark, data_dir, RAW_TABLE))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild fct_weather_daily and return it in descending date order."""
    return models.build_models(
        Warehouse.temporary(spark), read_dataset(spark, data_dir, RAW_TABLE)
    )


def build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both models and return the results of the nine declared data quality checks."""
    return models.build_and_check_models(
        Warehouse.temporary(spark), read_dataset(spark, data_dir, RAW_TABLE)
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast manually entered rows from strings to the model's types. Invalid values become null."""
    return cast_raw_rows(read_dataset(spark, data_dir, "weather_imports"))


def upsert_latest_hours(
    spark: SparkSession, data_dir: str, first_merge_at: datetime = datetime(2024, 3, 12)
) -> DataFrame:
    """Upsert new forecasts in two batches, split by fetch time at `first_merge_at`, and return the hourly table."""
    warehouse = Warehouse.temporary(spark)
    initial_hourly = _seed_hourly_table(warehouse, data_dir)
    responses = read_dataset(spark, data_dir, "forecast_responses")
    is_first_batch = f"fetched_at < {timestamp_literal(first_merge_at)}"
    for batch in (
        responses.filter(is_first_batch),
        responses.filter(f"NOT {is_first_batch}"),
    ):
        models.merge_hours(
            warehouse, staged_hours(explode_hourly_rows(parse_responses(batch)))
        )
    return models.with_merge_action(
        warehouse.table(models.HOURLY_TABLE).read(), initial_hourly
    )


def backfill_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge manual corrections into the hourly table and return it with the origin of each row."""
    warehouse = Warehouse.temporary(spark)
    initial_hourly = _seed_hourly_table(warehouse, data_dir)
    models.backfill(warehouse, read_dataset(spark, data_dir, "weather_imports"))
    merged = models.with_merge_action(
        warehouse.table(models.HOURLY_TABLE).read(), initial_hourly
    )
    return merged.selectExpr(
        "* EXCEPT (merge_action)",
        "IF(merge_action = 'unchanged', 'feed', 'import') AS origin",
    )


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2024, 3, 5, 12)
) -> DataFrame:
    """Build the daily table as of `built_at`, refresh it incrementally with all rows loaded since, and return it."""
    warehouse = Warehouse.temporary(spark)
    raw = read_dataset(spark, data_dir, RAW_TABLE)
    initial_loads = loads_as_of_time(read_log(spark, data_dir, RAW_TABLE), built_at)
    initial_batch, incremental_batch = revisions.stage_split_by_loads(
        raw, initial_loads
    )
    models.refresh_daily(warehouse, initial_batch)
    models.refresh_daily(warehouse, incremental_batch)
    affected_keys = (
        incremental_batch.select(*DAY_KEY)
        .distinct()
        .selectExpr("*", "true AS has_arrivals")
    )
    daily = join_null_safe(
        warehouse.table(models.LIVE_DAILY_TABLE).read(), affected_keys, DAY_KEY, "left"
    )
    return daily.selectExpr(
        "* EXCEPT (has_arrivals)", "has_arrivals IS NOT NULL AS touched"
    )


def check_not_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cause not-null checks to fail and return them with their failure reasons."""
    return quality.quarantine_invalid_rows(
        Warehouse.temporary(spark), read_dataset(spark, data_dir, RAW_TABLE)
    )


def retract_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the raw table's loads that fail data quality checks and return the updated daily table."""
    warehouse = Warehouse.temporary(spark)
    raw_table = warehouse.table(RAW_TABLE)
    raw_table.adopt(dataset_path(data_dir, RAW_TABLE), loads=None)
    models.build_models(warehouse, raw_table.read())
    retraction.retract_loads(warehouse, retraction.find_invalid_loads(warehouse))
    return retraction.get_daily_with_retractions(warehouse)


def check_unique_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate event IDs in the raw table."""
    return quality.find_duplicate_event_ids(read_dataset(spark, data_dir, RAW_TABLE))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range hourly values per day and metric."""
    return quality.count_range_violations(
        staged_hours(read_dataset(spark, data_dir, RAW_TABLE))
    )


def _seed_hourly_table(warehouse: Warehouse, data_dir: str) -> DataFrame:
    models.merge_hours(
        warehouse, staged_hours(read_dataset(warehouse.spark, data_dir, RAW_TABLE))
    )
    return warehouse.table(models.HOURLY_TABLE).read()
