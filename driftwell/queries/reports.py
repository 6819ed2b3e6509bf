"""Dashboard metrics and reports built on the hourly and daily weather models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators.nearest import nearest_points
from driftwell.plans import dashboard, geography, learning, sensors, series
from driftwell.plans.weather import (
    RAW_SLOT_KEY,
    RAW_TABLE,
    aggregate_daily,
    staged_hours,
)
from driftwell.sources.dataset import read_dataset

TRAINING_CUTOFF = datetime(2024, 3, 4)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three dashboard KPIs with their labels."""
    return dashboard.headline_figures(_read_daily(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily high and low temperatures in long format, in ascending date order."""
    return dashboard.highs_and_lows(_read_daily(spark, data_dir))


def precipitation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily precipitation totals in ascending date order."""
    return dashboard.precipitation_totals(_read_daily(spark, data_dir))


def period_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly weather rollups, per location and across all locations."""
    return dashboard.build_period_rollups(_read_hourly(spark, data_dir))


def rolling_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day averages and totals, and the day-over-day change."""
    return dashboard.compute_seven_day_trends(_read_daily(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest, windiest and wettest locations for each day."""
    return dashboard.rank_extreme_locations(_read_daily(spark, data_dir))


def grid_cell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather to a one-degree latitude/longitude grid."""
    return dashboard.aggregate_by_grid_cell(_read_daily(spark, data_dir))


def current_conditions(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2024, 3, 5, 12, 30)
) -> DataFrame:
    """Return the latest hourly record for each location, using only data available as of `clock`."""
    return dashboard.get_conditions_as_of(
        read_dataset(spark, data_dir, RAW_TABLE), clock
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles per day and metric."""
    return dashboard.estimate_metric_quantiles(_read_hourly(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each location's hourly time series."""
    return series.find_hourly_gaps(
        staged_hours(read_dataset(spark, data_dir, RAW_TABLE).select(*RAW_SLOT_KEY))
    )


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's temperatures to a regular hourly series, interpolating short gaps."""
    return series.resample_temperatures(_read_hourly(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive hours with precipitation for each location."""
    return series.find_wet_spells(_read_hourly(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly temperatures against the baseline for their location and hour of day."""
    return series.compute_anomaly_scores(_read_hourly(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations with precipitation into rain systems connected in space and time."""
    return geography.track_rain_systems(_read_hourly(spark, data_dir))


def cluster_location_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign locations to four clusters with similar weather."""
    return geography.cluster_by_climate(_read_hourly(spark, data_dir))


def nearest_forecast_location(
    spark: SparkSession, data_dir: str, radius_m: int = 50_000
) -> DataFrame:
    """Find the nearest grid point with stored forecasts for each configured location."""
    locations = read_dataset(spark, data_dir, "locations")
    return nearest_points(
        locations, "location_id", read_dataset(spark, data_dir, RAW_TABLE), radius_m
    )


def learn_rain_next_hour(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model and return the predicted probability of rain in the next hour for the holdout set."""
    return learning.predict_rain(_read_hourly(spark, data_dir), cutoff)


def sensor_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor reading to the forecast available when it was taken (as-of join)."""
    readings = read_dataset(spark, data_dir, "sensor_data")
    return sensors.join_forecast_as_of(
        readings, read_dataset(spark, data_dir, RAW_TABLE)
    )


def calibrate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature bias with a linear fit against the stored weather for its site."""
    readings = read_dataset(spark, data_dir, "sensor_data")
    return sensors.fit_sensor_calibration(
        readings, read_dataset(spark, data_dir, RAW_TABLE)
    )


def _read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_hours(read_dataset(spark, data_dir, RAW_TABLE))


def _read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily(_read_hourly(spark, data_dir))
