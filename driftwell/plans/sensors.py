"""Compare sensor readings with the forecasts for their sites."""

from pyspark.sql import DataFrame

from driftwell.functions.times import floor_to_hour
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import keep_latest
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.operators.skew import join_groups
from driftwell.plans.revisions import get_valid_revisions
from driftwell.plans.weather import (
    LOCATION,
    SLOT_KEY,
    all_not_null,
    is_plausible,
    cast_raw_rows,
)
from driftwell.session import materialize


def join_forecast_as_of(readings_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Join each reading to the latest temperature forecast for its hour and site as of the reading's timestamp.

    To avoid joining each reading to every revision of its slot, both inputs are unioned into one timeline per slot
    and the latest revision is forward-filled.
    """

    def build_timeline(sensor_df: DataFrame, weather_df: DataFrame) -> DataFrame:
        reading_keys_df = (
            _with_slot_key(sensor_df)
            .filter(all_not_null(SLOT_KEY))
            .selectExpr(*SLOT_KEY, "ts", "false AS is_revision")
        )
        revisions_df = get_valid_revisions(weather_df).selectExpr(
            *SLOT_KEY, "fetched_at AS ts", "true AS is_revision", "temperature_2m"
        )
        return revisions_df.unionByName(reading_keys_df, allowMissingColumns=True)

    window = RangePartitionedWindow(
        build_timeline(
            sample_for_boundaries(readings_df), sample_for_boundaries(raw_df)
        ),
        SLOT_KEY,
        ["ts"],
    )
    # Temperature is the first tie-breaker, so take the maximum among revisions with the same fetch time.
    timeline_df = window.collapse(
        build_timeline(readings_df, raw_df),
        members="count_if(NOT is_revision)",
        revision="IF(bool_or(is_revision), struct(ts AS fetched_at, max(temperature_2m) AS value), NULL)",
    )
    as_of_df = window.scan(timeline_df, running={"known": ("max", "revision")}).filter(
        "members > 0"
    )
    as_of_df = materialize(as_of_df.select(*SLOT_KEY, "ts", "known", "members"))
    keyed_df = _with_slot_key(readings_df)
    return join_groups(
        keyed_df,
        as_of_df,
        [*SLOT_KEY, "ts"],
        spread_by="device_id, ts, temp_c",
        how="left",
    ).select(
        *("device_id", "ts", *LOCATION, "temp_c"),
        *named_columns(
            forecast_temperature="known.value", forecast_fetched_at="known.fetched_at"
        ),
    )


def fit_sensor_calibration(readings_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Fit a linear regression of each device's readings on the stored temperatures for its site.

    Residuals are summed in a second pass, as deriving them from the variances loses all precision for a good fit.
    """
    order_by = ["fetched_at", "temperature_2m"]
    reference_df = keep_latest(
        cast_raw_rows(raw_df).select(*SLOT_KEY, *order_by), SLOT_KEY, order_by
    ).filter(is_plausible("temperature_2m"))
    valid_df = _with_slot_key(readings_df).filter(
        f"device_id IS NOT NULL AND {is_plausible('temperature_2m', 'temp_c')}"
    )
    pairs_df = materialize(
        valid_df.distinct()
        .join(reference_df, list(SLOT_KEY))
        .select("device_id", *named_columns(x="temperature_2m", y="double(temp_c)"))
    )
    coefficients_df = pairs_df.groupBy("device_id").agg(
        *named_columns(
            slope="IF(min(x) < max(x), regr_slope(y, x), NULL)",
            intercept="IF(min(x) < max(x), regr_intercept(y, x), NULL)",
        )
    )
    return (
        pairs_df.join(broadcast_if_small(materialize(coefficients_df)), "device_id")
        .groupBy("device_id", "slope", "intercept")
        .agg(
            *named_columns(
                pair_count="count(1)",
                residual_rms="sqrt(avg(pow(y - (slope * x + intercept), 2)))",
            )
        )
        .select("device_id", "pair_count", "slope", "intercept", "residual_rms")
    )


def _with_slot_key(readings_df: DataFrame) -> DataFrame:
    return readings_df.selectExpr(
        "device_id",
        "ts",
        "temp_c",
        f"{floor_to_hour('ts')} AS event_ts",
        "site.latitude",
        "site.longitude",
    )
