"""Health metrics for the forecast feed, derived from its responses."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from driftwell.functions.times import (
    SECOND,
    timestamp_literal,
    floor_to_hour,
    micros_between,
)
from driftwell.operators.frames import named_columns
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.sources.forecast_payloads import parse_responses

STALE_AFTER = timedelta(hours=6)

HEALTH_COUNTS = {
    "attempt_count": "count(1)",
    "good_count": "count_if(reason IS NULL)",
    "no_answer_count": "count_if(reason = 'no_answer')",
    "http_error_count": "count_if(reason = 'http_error')",
    "bad_payload_count": "count_if(reason NOT IN ('no_answer', 'http_error'))",
    "rows_delivered": "sum(hour_count)",
}


def compute_freshness(
    locations: DataFrame,
    responses: DataFrame,
    clock: datetime | None = None,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the age of each location's latest valid forecast and its freshness status: fresh, stale or never."""
    now = timestamp_literal(clock)
    aggregates = named_columns(
        attempts="count(1)",
        good="count_if(reason IS NULL)",
        last_attempt_at="max(fetched_at)",
        last_good_at="max(fetched_at) FILTER (WHERE reason IS NULL)",
    )
    fetch_stats = (
        parse_responses(responses.filter(f"fetched_at <= {now}"))
        .groupBy("location_id")
        .agg(*aggregates)
    )
    age = f"{micros_between('last_good_at', now)} div {SECOND}"
    return locations.join(fetch_stats, "location_id", "left").selectExpr(
        "location_id",
        "coalesce(attempts, 0) AS attempt_count",
        "coalesce(good, 0) AS good_count",
        "last_attempt_at",
        "last_good_at",
        f"{age} AS age_seconds",
        f"""CASE WHEN last_good_at IS NULL THEN 'never'
            WHEN {age} <= {stale_after.total_seconds()} THEN 'fresh' ELSE 'stale' END AS freshness""",
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find each location's runs of consecutive failed fetches, and when the feed recovered."""
    order = ["fetched_at", "fetch_id"]
    attempts = parse_responses(responses).selectExpr(
        "location_id", *order, "reason IS NOT NULL AS failed"
    )
    runs = RangePartitionedWindow(
        sample_for_boundaries(responses), ["location_id"], order
    ).runs(attempts, "failed")
    return runs.filter("failed").selectExpr(
        "fetch_id AS first_fetch_id",
        "location_id",
        "fetched_at AS started_at",
        "run_last.fetched_at AS last_failed_at",
        "run_length AS failed_count",
        "run_next.fetched_at AS recovered_at",
    )


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count attempts, failures by type and delivered rows per hourly window of fetch time."""
    by_hour = parse_responses(responses).groupBy(
        *named_columns(window_start=floor_to_hour("fetched_at"))
    )
    return by_hour.agg(*named_columns(**HEALTH_COUNTS))
