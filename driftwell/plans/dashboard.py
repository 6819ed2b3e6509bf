"""Dashboard metrics and time series, derived from the daily and hourly models."""

from datetime import datetime

from pyspark.sql import DataFrame

from driftwell.functions.numbers import floor_double, format_with_unit
from driftwell.functions.times import MINUTE, timestamp_literal, micros_between
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import keep_latest
from driftwell.plans.weather import (
    DAILY_MEASURES,
    DAY_KEY,
    LOCATION,
    METRICS,
    REVISION_ORDER,
    SLOT_KEY,
    all_not_null,
    cast_raw_rows,
)

# Maps each daily mean column to the hourly metric it averages.
_MEAN_METRICS = {
    "avg_temperature_2m": "temperature_2m",
    "avg_humidity": "relative_humidity_2m",
    "avg_surface_pressure": "surface_pressure",
}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001


def headline_figures(daily: DataFrame) -> DataFrame:
    """Return one row with the average daily mean temperature, peak wind, total precipitation and display labels."""
    measures = named_columns(
        avg_daily_temperature="avg(avg_temperature_2m)",
        max_wind_speed="max(max_wind_speed)",
        total_precipitation="coalesce(sum(total_precipitation), 0D)",
    )
    labels = named_columns(
        temperature_label=format_with_unit("avg_daily_temperature", "°C"),
        wind_label=format_with_unit("max_wind_speed", "km/h"),
        precipitation_label=format_with_unit("total_precipitation", "mm"),
    )
    return daily.agg(*measures).select("*", *labels)


def highs_and_lows(daily: DataFrame) -> DataFrame:
    """Return the maximum and minimum temperature per day and location in long format, oldest day first."""
    measures = ["max_temperature_2m", "min_temperature_2m"]
    return daily.unpivot(list(DAY_KEY), measures, "metric", "temperature").orderBy(
        *DAY_KEY, "metric"
    )


def precipitation_totals(daily: DataFrame) -> DataFrame:
    """Return total precipitation per day and location, oldest day first."""
    return daily.select(*DAY_KEY, "total_precipitation").orderBy(*DAY_KEY)


def build_period_rollups(hourly: DataFrame) -> DataFrame:
    """Roll up the daily measures by week and month, per location and (with null coordinates) across all locations.

    Hourly rows are pre-aggregated by day, keeping sums and counts so that means still weight every hour equally.
    """
    partial_aggs = {
        name: measure
        for name, measure in DAILY_MEASURES.items()
        if name not in _MEAN_METRICS
    }
    for metric in _MEAN_METRICS.values():
        partial_aggs |= {
            f"sum_{metric}": f"sum(double({metric}))",
            f"count_{metric}": f"count({metric})",
        }
    daily = (
        hourly.filter(all_not_null(SLOT_KEY))
        .groupBy(*DAY_KEY)
        .agg(*named_columns(**partial_aggs))
    )
    periods = daily.selectExpr(
        "*",
        """stack(2, 'week', trunc(event_date, 'week'), 'month', trunc(event_date, 'month'))
            AS (period_kind, period_start)""",
    )
    final_aggs = named_columns(
        max_temperature_2m="max(max_temperature_2m)",
        min_temperature_2m="min(min_temperature_2m)",
        max_wind_speed="max(max_wind_speed)",
        total_precipitation="sum(total_precipitation)",
        hourly_records="sum(hourly_records)",
        last_fetched_at="max(last_fetched_at)",
        # A period has at most 31 days, so its distinct days fit in a bitmask.
        day_count="bigint(bit_count(bit_or(shiftleft(1L, datediff(event_date, period_start)))))",
        **{
            name: f"try_divide(sum(sum_{metric}), sum(count_{metric}))"
            for name, metric in _MEAN_METRICS.items()
        },
    )
    period_keys = ["period_kind", "period_start"]
    keys = [*period_keys, *LOCATION]
    return (
        periods.groupingSets([keys, period_keys], *keys)
        .agg(*final_aggs)
        .select(*keys, *DAILY_MEASURES, "day_count")
    )


def compute_seven_day_trends(daily: DataFrame) -> DataFrame:
    """Compute each location's rolling means and totals over seven calendar days, and its day-over-day change.

    A location has one row per day, so its window partition stays small however often it was fetched.
    """
    window = "PARTITION BY latitude, longitude ORDER BY day_no"
    rolling_week = f"OVER ({window} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    previous_day = f"OVER ({window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    days = daily.filter(all_not_null(DAY_KEY)).selectExpr(
        "*", "unix_date(event_date) AS day_no"
    )
    return days.select(
        *DAY_KEY,
        *named_columns(
            days_in_window=f"count(1) {rolling_week}",
            temperature_7d=f"avg(avg_temperature_2m) {rolling_week}",
            precipitation_7d=f"sum(total_precipitation) {rolling_week}",
            temperature_change=f"avg_temperature_2m - max(avg_temperature_2m) {previous_day}",
        ),
    )


def rank_extreme_locations(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the hottest, coldest, windiest and wettest locations per day, breaking ties by ascending coordinates.

    Spark applies the top-N limit within each task before the shuffle, so no task processes a whole day.
    """
    readings = daily.filter(all_not_null(DAY_KEY)).selectExpr(
        *DAY_KEY,
        """stack(4, 'hottest', max_temperature_2m, 'coldest', min_temperature_2m, 'windiest', max_wind_speed,
            'wettest', round(total_precipitation, 6)) AS (category, reading)""",
    )
    rank_expr = """row_number() OVER (PARTITION BY event_date, category
        ORDER BY IF(category = 'coldest', reading, -reading), latitude, longitude)"""
    ranked = readings.filter("reading IS NOT NULL").select(
        "event_date",
        "category",
        *named_columns(rank_no=rank_expr),
        *LOCATION,
        "reading",
    )
    return ranked.filter(f"rank_no <= {top_n}")


def aggregate_by_grid_cell(daily: DataFrame) -> DataFrame:
    """Aggregate daily weather by one-degree grid cell, weighting every location equally."""
    cell_keys = named_columns(
        cell_latitude=floor_double("latitude"), cell_longitude=floor_double("longitude")
    )
    measures = named_columns(
        location_count="count(1)",
        avg_temperature="avg(avg_temperature_2m)",
        avg_precipitation="avg(total_precipitation)",
        max_wind_speed="max(max_wind_speed)",
    )
    return (
        daily.filter(all_not_null(DAY_KEY))
        .groupBy("event_date", *cell_keys)
        .agg(*measures)
    )


def get_conditions_as_of(raw_df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Return each location's latest hourly record known as of `clock`, with its age in minutes."""
    now = timestamp_literal(clock)
    as_of_df = cast_raw_rows(raw_df).filter(
        f"{all_not_null(LOCATION)} AND event_ts <= {now} AND fetched_at <= {now}"
    )
    age = named_columns(age_minutes=f"{micros_between('event_ts', now)} div {MINUTE}")
    latest = keep_latest(as_of_df, LOCATION, ["event_ts", *REVISION_ORDER])
    return latest.select(*LOCATION, "event_ts", *METRICS, "fetched_at", *age)


def estimate_metric_quantiles(hourly: DataFrame) -> DataFrame:
    """Compute approximate daily quantiles of each measured metric, using sketches that merge across tasks."""
    metric_exprs = [
        f"double({metric}) AS {metric}"
        for metric in METRICS
        if metric != "weather_code"
    ]
    values = hourly.filter(all_not_null(SLOT_KEY)).selectExpr(
        "event_date", *metric_exprs
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = f"percentile_approx(value, array({probabilities}), {round(1 / QUANTILE_RANK_ERROR)})"
    return (
        values.unpivot("event_date", None, "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("event_date", "metric")
        .agg(*named_columns(value_count="count(1)", quantiles=quantiles_expr))
        .select(
            "*",
            *named_columns(
                **{name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)}
            ),
        )
        .drop("quantiles")
    )
