"""Hourly time series per location: gap detection, wet spells, resampling and anomaly scores.

Window functions run on deduplicated, hour-aligned rows. This caps each location at 8,784 rows per year,
regardless of skew in the raw table.
"""

from pyspark.sql import DataFrame

from driftwell.functions.times import epoch_hour, floor_to_hour, from_epoch_hour
from driftwell.operators.frames import named_columns
from driftwell.operators.placement import broadcast_if_small
from driftwell.plans.weather import LOCATION, SLOT_KEY, all_not_null, is_plausible
from driftwell.session import materialize, get_shuffle_partitions

MAX_INTERPOLATION_HOURS = 6
MIN_DEVIATION = 0.1

_HOURLY_WINDOW = "OVER (PARTITION BY latitude, longitude ORDER BY hour_no)"
_HOURS_PER_CHUNK = 10_000


def find_hourly_gaps(hourly: DataFrame) -> DataFrame:
    """Return one row per range of missing hours between two consecutive records of a location."""
    with_next_hour = _filter_whole_hours(hourly).selectExpr(
        *LOCATION, "hour_no", f"lead(hour_no) {_HOURLY_WINDOW} AS next_no"
    )
    return with_next_hour.filter("next_no > hour_no + 1").select(
        *LOCATION,
        *named_columns(
            gap_start=from_epoch_hour("hour_no + 1"),
            gap_end=from_epoch_hour("next_no - 1"),
            hour_count="next_no - hour_no - 1",
        ),
    )


def find_wet_spells(hourly: DataFrame) -> DataFrame:
    """Return one row per run of consecutive hours with precipitation. A dry, null or missing hour ends a run."""
    wet_hours = _filter_whole_hours(hourly).filter("precipitation > 0")
    aggregations = named_columns(
        spell_start="min(event_ts)",
        spell_end="max(event_ts)",
        wet_hours="count(1)",
        total_precipitation="sum(precipitation)",
        peak_precipitation="max(precipitation)",
    )
    spells = wet_hours.selectExpr(
        "*", f"hour_no - row_number() {_HOURLY_WINDOW} AS spell"
    )
    return spells.groupBy(*LOCATION, "spell").agg(*aggregations).drop("spell")


def resample_temperatures(
    hourly: DataFrame, max_interpolation_hours: int = MAX_INTERPOLATION_HOURS
) -> DataFrame:
    """Resample each location to one row per hour, from its first plausible temperature to its last.

    Gaps between known values at most `max_interpolation_hours` apart are linearly interpolated; longer gaps stay null.
    """
    valid_readings = _filter_whole_hours(hourly).filter(is_plausible("temperature_2m"))
    intervals = valid_readings.selectExpr(
        *LOCATION,
        "hour_no",
        "temperature_2m",
        f"coalesce(lead(hour_no) {_HOURLY_WINDOW} - hour_no, 1) AS span",
        f"lead(temperature_2m) {_HOURLY_WINDOW} - temperature_2m AS rise",
    )
    # Explode in two stages with a shuffle in between, so a mistyped year cannot cause a huge array or a skewed task.
    # Set the partition count explicitly, or Spark would coalesce partitions based on their size before the explode.
    chunks = intervals.selectExpr(
        "*", f"explode(sequence(0, span - 1, {_HOURS_PER_CHUNK})) AS chunk"
    )
    exploded = chunks.repartition(
        get_shuffle_partitions(hourly.sparkSession), *LOCATION, "chunk"
    ).selectExpr(
        "*",
        f"explode(sequence(chunk, least(chunk + {_HOURS_PER_CHUNK}, span) - 1)) AS step",
    )
    can_interpolate = f"span <= {max_interpolation_hours}"
    return exploded.selectExpr(
        f"{from_epoch_hour('hour_no + step')} AS event_ts",
        *LOCATION,
        f"""CASE WHEN step = 0 THEN temperature_2m
            WHEN {can_interpolate} THEN temperature_2m + rise * step / span END AS temperature_2m""",
        f"CASE WHEN step = 0 THEN 'known' WHEN {can_interpolate} THEN 'interpolated' ELSE 'missing' END AS fill_kind",
    )


def compute_anomaly_scores(hourly: DataFrame) -> DataFrame:
    """Score temperatures against the exact median and median absolute deviation per location and hour of day.

    The medians are computed from frequency counts, so a group's size depends on its number of distinct
    temperatures rather than its row count.
    """
    group_keys = [*LOCATION, "hour_of_day"]
    readings = materialize(
        hourly.filter(all_not_null([*SLOT_KEY, "temperature_2m"])).selectExpr(
            *SLOT_KEY, "temperature_2m", "hour(event_ts) AS hour_of_day"
        )
    )
    counts = readings.groupBy(*group_keys, "temperature_2m").count()
    with_median = counts.selectExpr(
        "*",
        f"percentile(temperature_2m, 0.5, count) OVER (PARTITION BY {', '.join(group_keys)}) AS centre",
    )
    baselines = with_median.groupBy(*group_keys).agg(
        *named_columns(
            usual_temperature="max(centre)",
            usual_deviation="percentile(abs(temperature_2m - centre), 0.5, count)",
        )
    )
    score_expr = f"(temperature_2m - usual_temperature) / greatest(usual_deviation, {MIN_DEVIATION}D)"
    return readings.join(broadcast_if_small(materialize(baselines)), group_keys).select(
        *SLOT_KEY,
        "temperature_2m",
        "usual_temperature",
        "usual_deviation",
        *named_columns(anomaly_score=score_expr),
    )


def _filter_whole_hours(hourly: DataFrame) -> DataFrame:
    hour_aligned = hourly.filter(
        f"{all_not_null(SLOT_KEY)} AND event_ts = {floor_to_hour('event_ts')}"
    )
    return hour_aligned.selectExpr("*", f"{epoch_hour('event_ts')} AS hour_no")
