"""Forecast revision analysis: version history, conflicts, late loads, restatements and forecast error.

These jobs need every revision, not just the latest. They scan each slot's revisions with `RangePartitionedWindow`,
which handles skew by splitting a frequently fetched slot across tasks.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from driftwell.functions import times
from driftwell.functions.syntax import struct_of
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import keep_latest, latest_before_and_after
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.operators.skew import salted_join
from driftwell.plans.weather import (
    LOCATION,
    METRICS,
    REVISION_ORDER,
    SLOT_KEY,
    all_not_null,
    is_plausible,
    cast_raw_rows,
    with_event_id_and_date,
)
from driftwell.session import materialize
from driftwell.tables.history import loads_as_of_time, with_commit_time

REVISION_KEY = (*SLOT_KEY, "fetched_at")
LATE_AFTER_MS = 300_000
RESTATEMENT_TOLERANCE = 1e-6


def get_valid_revisions(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw rows and keep those with a non-null slot key and fetch time."""
    return cast_raw_rows(raw_df, extra_columns).filter(all_not_null(REVISION_KEY))


def join_commit_log(
    raw_df: DataFrame, log_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join raw rows to their load's timestamp_ms, salting by day and location to keep those revisions co-located."""
    salt_exprs = ", ".join(
        [
            "left(string(event_time), 10)",
            *(name for name in LOCATION if name in raw_df.columns),
        ]
    )
    return salted_join(
        raw_df,
        log_df.select("snapshot_id", "timestamp_ms"),
        "snapshot_id",
        f"struct({salt_exprs})",
        how,
    )


def stage_split_by_loads(
    raw_df: DataFrame, loads_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return staged hourly rows for the given loads and for all other rows, computed and materialized together."""
    flagged_df = join_commit_log(raw_df, loads_df, "left").select(
        "*", *named_columns(is_given="timestamp_ms IS NOT NULL")
    )
    latest_df = materialize(
        keep_latest(
            cast_raw_rows(flagged_df, ["is_given"]),
            [*SLOT_KEY, "is_given"],
            REVISION_ORDER,
        )
    )
    hourly_df = with_event_id_and_date(latest_df)
    return hourly_df.filter("is_given").drop("is_given"), hourly_df.filter(
        "NOT is_given"
    ).drop("is_given")


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each slot's metrics, with validity intervals based on fetch time."""
    window = RangePartitionedWindow(
        get_valid_revisions(sample_for_boundaries(raw_df)), SLOT_KEY, ["fetched_at"]
    )
    revisions_df = window.collapse(
        get_valid_revisions(raw_df), metrics=f"max({struct_of(METRICS)})"
    )
    return window.runs(revisions_df, "metrics").selectExpr(
        *SLOT_KEY,
        "run_no AS version_no",
        "metrics.*",
        "fetched_at AS valid_from",
        "run_next.fetched_at AS valid_to",
        "run_length AS revision_count",
    )


def find_revision_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find revisions with the same key but different metrics. `is_latest` flags the conflicts that affect reports."""
    window = RangePartitionedWindow(
        get_valid_revisions(sample_for_boundaries(raw_df)), SLOT_KEY, ["fetched_at"]
    )
    revisions_df = window.collapse(
        get_valid_revisions(raw_df),
        variant_count=f"count(DISTINCT {struct_of(METRICS)})",
        record_count="count(1)",
    )
    return (
        window.scan(revisions_df, following={"next_fetch": "fetched_at"})
        .filter("variant_count > 1")
        .selectExpr(
            *REVISION_KEY,
            "variant_count",
            "record_count",
            "next_fetch IS NULL AS is_latest",
        )
    )


def diff_snapshots(
    raw_df: DataFrame, log_df: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the slots that were inserted, or whose metrics changed, between two snapshots of the raw table."""
    if times.utc_clock(old_time) > times.utc_clock(new_time):
        raise ValueError("The old state must not be later than the new one")
    typed_df = cast_raw_rows(
        join_commit_log(raw_df, loads_as_of_time(log_df, new_time)), ["timestamp_ms"]
    ).filter(all_not_null(SLOT_KEY))
    comparison_df = latest_before_and_after(
        typed_df,
        SLOT_KEY,
        REVISION_ORDER,
        f"timestamp_ms <= {times.timestamp_millis(old_time)}",
    )
    change_count_expr = " + ".join(
        f"int(old.{metric} IS DISTINCT FROM new.{metric})" for metric in METRICS
    )
    return comparison_df.filter(f"old IS NULL OR {change_count_expr} > 0").selectExpr(
        *SLOT_KEY,
        "IF(old IS NULL, 'inserted', 'updated') AS change_kind",
        *(f"new.{metric}" for metric in METRICS),
        "new.fetched_at",
        "old.fetched_at AS old_fetched_at",
        f"IF(old IS NULL, NULL, {change_count_expr}) AS changed_metrics",
    )


def find_restatements(raw_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the daily aggregates whose current values differ from their values as of the end of that day."""
    typed_df = cast_raw_rows(join_commit_log(raw_df, log_df), ["timestamp_ms"]).filter(
        all_not_null(SLOT_KEY)
    )
    is_on_time = (
        f"timestamp_ms < (unix_date(cast(event_ts AS date)) + 1L) * {times.DAY // 1000}"
    )
    comparison_df = latest_before_and_after(
        typed_df, SLOT_KEY, REVISION_ORDER, is_on_time
    )
    daily_df = comparison_df.groupBy(
        *named_columns(event_date="cast(event_ts AS date)"), *LOCATION
    ).agg(
        *named_columns(
            first_records="count(old)",
            final_records="count(new)",
            first_temperature="avg(old.temperature_2m)",
            final_temperature="avg(new.temperature_2m)",
            first_precipitation="sum(old.precipitation)",
            final_precipitation="sum(new.precipitation)",
        )
    )
    change_predicates = (
        f"abs(first_{name} - final_{name}) > {RESTATEMENT_TOLERANCE} OR isnull(first_{name}) != isnull(final_{name})"
        for name in ("records", "temperature", "precipitation")
    )
    return daily_df.filter(" OR ".join(change_predicates))


def compute_load_latency(
    raw_df: DataFrame, log_df: DataFrame, late_after_ms: int = LATE_AFTER_MS
) -> DataFrame:
    """Compute fetch-to-commit latency and counts of late and already superseded rows per commit date."""
    order_by = ["timestamp_ms", "fetched_at"]

    def get_committed_revisions(df: DataFrame) -> DataFrame:
        return with_commit_time(get_valid_revisions(df, "snapshot_id"), log_df).select(
            *SLOT_KEY, *order_by
        )

    window = RangePartitionedWindow(
        get_committed_revisions(sample_for_boundaries(raw_df)), SLOT_KEY, order_by
    )
    counts_df = window.collapse(get_committed_revisions(raw_df), count="count(1)")
    # Fetch times are sorted ascending within a commit, so a greater running max must come from an earlier commit.
    running_max_df = window.scan(
        counts_df, running={"newest_so_far": ("max", "fetched_at")}
    )
    delay_expr = f"timestamp_ms - {times.epoch_millis('fetched_at')}"
    commit_date_expr = f"cast({times.from_epoch_micros('timestamp_ms * 1000')} AS date)"
    return running_max_df.groupBy(*named_columns(commit_date=commit_date_expr)).agg(
        *named_columns(
            row_count="sum(count)",
            late_rows=f"sum(IF({delay_expr} > {late_after_ms}, count, 0))",
            superseded_rows="sum(IF(newest_so_far > fetched_at, count, 0))",
            max_delay_ms=f"max({delay_expr})",
        )
    )


def forecast_pairs(raw_df: DataFrame) -> DataFrame:
    """Pair each temperature forecast that has a positive lead time with the settled value for its hour.

    The settled value is the slot's latest revision, provided it was fetched at or after the start of the hour.
    """

    def with_lead_time(df: DataFrame) -> DataFrame:
        return get_valid_revisions(df).select(
            "*",
            *named_columns(lead_micros=times.micros_between("fetched_at", "event_ts")),
        )

    latest_first_window = RangePartitionedWindow(
        with_lead_time(sample_for_boundaries(raw_df)),
        SLOT_KEY,
        ["lead_micros", "fetched_at"],
    )
    # These are the first two tie-breakers, so the other metrics cannot affect the result and can be pruned.
    revisions_df = latest_first_window.collapse(
        with_lead_time(raw_df),
        forecast="max(struct(temperature_2m, relative_humidity_2m))",
    )
    range_checks = (
        is_plausible("temperature_2m", f"{column}.temperature_2m")
        for column in ("forecast", "settled")
    )
    return (
        latest_first_window.scan(
            revisions_df,
            running={
                "settled": ("min", "struct(lead_micros, forecast.temperature_2m)")
            },
        )
        .filter(
            f"lead_micros > 0 AND settled.lead_micros <= 0 AND {' AND '.join(range_checks)}"
        )
        .selectExpr(
            *REVISION_KEY,
            "forecast.temperature_2m AS forecast_temperature",
            "forecast.relative_humidity_2m AS forecast_humidity",
            "settled.temperature_2m AS settled_temperature",
            f"lead_micros div {times.HOUR} AS lead_hours",
        )
    )


def compute_error_by_lead(pairs_df: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE by lead time in whole hours."""
    error_expr = "(forecast_temperature - settled_temperature)"
    return pairs_df.groupBy("lead_hours").agg(
        *named_columns(
            pair_count="count(1)",
            mean_error=f"avg({error_expr})",
            mean_absolute_error=f"avg(abs({error_expr}))",
            root_mean_square_error=f"sqrt(avg({error_expr} * {error_expr}))",
        )
    )
