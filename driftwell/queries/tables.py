"""Queries for previewing, profiling, writing and maintaining data lake tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators import profile
from driftwell.operators.frames import named_columns
from driftwell.operators.schemas import normalize_column_types
from driftwell.plans import quality, storage
from driftwell.plans.weather import LOCATION, RAW_TABLE, staged_hours
from driftwell.session import create_scratch_dir
from driftwell.sources.dataset import read_dataset
from driftwell.sources.parquet_files import read_partitioned, write_partitioned
from driftwell.tables.history import RETENTION_DAYS
from driftwell.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

MAINTENANCE_CLOCK = datetime(2024, 3, 11, 2)


def table_preview(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    table: str = "weather_events",
    limit: int = profile.PREVIEW_ROWS,
) -> DataFrame:
    """Return arbitrary, unmodified rows from a table, with a row limit between 50 and 2,000."""
    return profile.preview(read_dataset(spark, data_dir, f"{namespace}.{table}"), limit)


def sample_preview(
    spark: SparkSession, data_dir: str, rows_per_location: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of raw rows, with the same sample size for each location."""
    return profile.sample_per_group(
        read_dataset(spark, data_dir, RAW_TABLE), LOCATION, rows_per_location, seed
    )


def table_profile(
    spark: SparkSession, data_dir: str, table: str = RAW_TABLE
) -> DataFrame:
    """Profile each column of a table: type, nulls, exact distinct count and value range."""
    return profile.profile_columns(read_dataset(spark, data_dir, table))


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, table: str = RAW_TABLE
) -> DataFrame:
    """Return the approximate distinct count for each column of a table."""
    return profile.estimate_cardinality(read_dataset(spark, data_dir, table))


def approx_busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that account for at least 2% of the rows in the raw table."""
    return quality.find_heavy_hitter_locations(read_dataset(spark, data_dir, RAW_TABLE))


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize sensor readings to the eight supported column types, write them to a table and read them back."""
    readings_df = read_dataset(spark, data_dir, "sensor_data").withColumnRenamed(
        "sent_ns", "sent_at"
    )
    table = Warehouse.temporary(spark).table("sensor_data")
    table.append(normalize_column_types(readings_df, nanosecond_columns=["sent_at"]))
    return table.read()


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged hourly rows partitioned by date and return statistics for each partition."""
    hourly_df = staged_hours(read_dataset(spark, data_dir, RAW_TABLE))
    output_path = f"{create_scratch_dir(spark, 'export')}/hours"
    write_partitioned(hourly_df, output_path, "event_date")
    aggregations = named_columns(
        row_count="count(1)",
        location_count="count(DISTINCT latitude, longitude)",
        first_ts="min(event_ts)",
        last_ts="max(event_ts)",
    )
    return (
        read_partitioned(spark, output_path, hourly_df.schema)
        .groupBy("event_date")
        .agg(*aggregations)
    )


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered table with its current snapshot and storage usage."""
    return storage.build_table_inventory(
        *_read_datasets(
            spark, data_dir, "catalog_tables", "table_snapshots", "data_files"
        )
    )


def compaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's small files for compaction into one file per group."""
    return storage.plan_compaction_groups(
        *_read_datasets(spark, data_dir, "data_files", "table_snapshots")
    )


def orphan_files(
    spark: SparkSession, data_dir: str, clock: datetime = MAINTENANCE_CLOCK
) -> DataFrame:
    """Return the data files that are not referenced by any committed load."""
    return storage.find_orphan_files(
        *_read_datasets(
            spark, data_dir, "data_files", "table_snapshots", "catalog_tables"
        ),
        clock,
    )


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = MAINTENANCE_CLOCK,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Write the snapshot log without expired entries and report each snapshot as current, retained or expired."""
    snapshots_df = read_dataset(spark, data_dir, "table_snapshots")
    return storage.expire_log(
        Warehouse.temporary(spark), snapshots_df, clock, retention_days
    )


def _read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]
