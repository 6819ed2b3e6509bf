"""Queries that run the forecast feed against recorded responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftwell.plans import feed, feed_health
from driftwell.plans.weather import RAW_TABLE
from driftwell.sources.dataset import dataset_path, read_dataset, read_log
from driftwell.sources.forecast_payloads import (
    FEED_COLUMNS,
    parse_responses,
    unpivot_variables,
)
from driftwell.sources.forecast_service import ForecastService, RecordedService
from driftwell.tables.warehouse import Warehouse

MAINTENANCE_NIGHTS = tuple(datetime(2024, 3, day, 2) for day in (11, 12, 13, 14))


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the hourly rows of all valid responses into a new raw table and return its contents."""
    warehouse = Warehouse.temporary(spark)
    feed.load_responses(warehouse, _read_responses(spark, data_dir))
    return warehouse.table(RAW_TABLE).read().select(*FEED_COLUMNS)


def forecast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed and malformed responses to the rejects table and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    feed.record_rejects(warehouse, parse_responses(_read_responses(spark, data_dir)))
    return warehouse.table(feed.REJECTS_TABLE).read().select(*feed.REJECT_COLUMNS)


def forecast_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every hourly variable of the valid responses to long format."""
    return unpivot_variables(parse_responses(_read_responses(spark, data_dir)))


def forecast_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the responses to the existing raw table and return the validated daily table."""
    return feed.run_daily_pipeline(
        _create_seeded_warehouse(spark, data_dir), _read_responses(spark, data_dir)
    )


def feed_with_nightly_maintenance(
    spark: SparkSession, data_dir: str, nights: Sequence[datetime] = MAINTENANCE_NIGHTS
) -> DataFrame:
    """Alternate ingestion and maintenance on the existing raw table, reporting its loads and rows after each night."""
    return feed.process_backlog(
        _create_seeded_warehouse(spark, data_dir),
        _read_responses(spark, data_dir),
        nights,
    )


def poll_locations(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = datetime(2024, 3, 12, 12),
    service: ForecastService | None = None,
) -> DataFrame:
    """Poll each location once and report the outcome. Recorded responses are replayed unless `service` is given."""
    locations = read_dataset(spark, data_dir, "locations")
    service = service or RecordedService(_read_responses(spark, data_dir))
    return feed.build_poll_report(locations, feed.poll(locations, service, clock))


def source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2024, 3, 14)
) -> DataFrame:
    """Return the time since each location last received a usable forecast."""
    return feed_health.compute_freshness(
        read_dataset(spark, data_dir, "locations"),
        _read_responses(spark, data_dir),
        clock,
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive failed fetches for each location."""
    return feed_health.find_outages(_read_responses(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "forecast_responses")


def _create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.table(RAW_TABLE).adopt(
        dataset_path(data_dir, RAW_TABLE), read_log(spark, data_dir, RAW_TABLE)
    )
    return warehouse
