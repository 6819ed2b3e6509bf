"""Load history, time travel and revision analysis queries for the raw weather table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftwell.errors import TableNotFoundError
from driftwell.plans import learning, revisions
from driftwell.plans.weather import RAW_TABLE, staged_hours
from driftwell.queries.reports import TRAINING_CUTOFF
from driftwell.sources.dataset import has_dataset, read_dataset, read_log
from driftwell.tables import history


def load_history(
    spark: SparkSession, data_dir: str, table: str = RAW_TABLE
) -> DataFrame:
    """Return a table's loads in commit order, with the number of rows each one added.

    Accepts the raw table or any table in the catalog, even one with no loads. Raises TableNotFoundError otherwise.
    """
    table_filter = col("full_name") == table
    if (
        table != RAW_TABLE
        and read_dataset(spark, data_dir, "catalog_tables")
        .filter(table_filter)
        .isEmpty()
    ):
        raise TableNotFoundError(f"Table {table} is not in the catalog of {data_dir}")
    log = read_log(spark, data_dir, table)
    df = (
        read_dataset(spark, data_dir, table)
        if has_dataset(spark, data_dir, table)
        else log.limit(0)
    )
    return history.describe_loads(log, df)


def read_as_of_time(
    spark: SparkSession,
    data_dir: str,
    table: str = RAW_TABLE,
    moment: datetime = datetime(2024, 3, 1, 12),
) -> DataFrame:
    """Read a table as of the given timestamp."""
    df, log = _read_table_and_log(spark, data_dir, table)
    return history.filter_rows_by_loads(df, history.loads_as_of_time(log, moment))


def read_as_of_snapshot(
    spark: SparkSession,
    data_dir: str,
    table: str = RAW_TABLE,
    snapshot_id: int | None = None,
) -> DataFrame:
    """Return the staged hourly rows as of a snapshot (by default the middle one). An unknown ID raises an error."""
    df, log = _read_table_and_log(spark, data_dir, table)
    if snapshot_id is None:
        snapshot_id = history.snapshot_at_position(log, (log.count() + 1) // 2)
    loads = (
        log if snapshot_id is None else history.loads_as_of_snapshot(log, snapshot_id)
    )
    hourly = staged_hours(revisions.join_commit_log(df, loads))
    return hourly.withColumn("as_of_snapshot_id", lit(snapshot_id).cast("long"))


def hourly_changes_between(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2024, 3, 1, 12),
    new: datetime = datetime(2024, 3, 8, 12),
) -> DataFrame:
    """Return the hourly rows inserted or updated between the raw table's snapshots as of `old` and `new`."""
    return revisions.diff_snapshots(*_read_table_and_log(spark, data_dir), old, new)


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily aggregates that changed after their day had ended."""
    return revisions.find_restatements(*_read_table_and_log(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's commit latency and the number of rows already superseded on arrival."""
    return revisions.compute_load_latency(*_read_table_and_log(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each forecast hour with their validity intervals."""
    return revisions.build_version_history(read_dataset(spark, data_dir, RAW_TABLE))


def conflicting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions that have the same fetch time but different values."""
    return revisions.find_revision_conflicts(read_dataset(spark, data_dir, RAW_TABLE))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of early temperature forecasts against the final value, by lead time in hours."""
    return revisions.compute_error_by_lead(
        revisions.forecast_pairs(read_dataset(spark, data_dir, RAW_TABLE))
    )


def learn_forecast_correction(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a correction model and return the corrected early forecasts for the holdout set."""
    return learning.correct_forecasts(
        revisions.forecast_pairs(read_dataset(spark, data_dir, RAW_TABLE)), cutoff
    )


def _read_table_and_log(
    spark: SparkSession, data_dir: str, table: str = RAW_TABLE
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, table), read_log(spark, data_dir, table)
