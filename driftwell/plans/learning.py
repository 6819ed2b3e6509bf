"""Models trained on stored weather data. Each trains on hours before a cutoff and predicts those at or after it.

Both are fitted from sufficient statistics that Spark aggregates in one pass, so training scales like a group-by.
"""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from driftwell.functions.times import HOUR, timestamp_literal, epoch_micros
from driftwell.operators.frames import named_columns
from driftwell.plans.revisions import REVISION_KEY
from driftwell.plans.weather import SLOT_KEY, all_not_null, is_plausible
from driftwell.session import materialize

NUM_FOLDS = 5
MIN_GAIN = 0.02
PRIOR_EXAMPLES = 30

# Error model features. The first two, intercept and lead time, form the linear baseline.
ERROR_FEATURES = (
    "1D",
    "double(lead_hours)",
    "forecast_temperature",
    f"IF({is_plausible('relative_humidity_2m', 'forecast_humidity')}, forecast_humidity - 60D, 0D)",
    f"sin(hour(event_ts) * {math.tau / 24}D)",
    f"cos(hour(event_ts) * {math.tau / 24}D)",
)
# Rain model features, ordered from coarse to fine. Their combined cardinality is at most 2 * 101 * 8 * 3.
RAIN_FEATURES = {
    "is_wet": "precipitation > 0",
    "sky": f"IF({is_plausible('weather_code')}, weather_code, -1)",
    "intensity": "IF(precipitation > 0, least(greatest(floor(log2(precipitation)), -4), 3), 0)",
    "trend": "coalesce(int(signum(precipitation - precipitation_before)), 0)",
}


def correct_forecasts(pairs_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict settled temperatures for hours at or after `cutoff` by subtracting each forecast's expected error."""
    pairs_df = materialize(pairs_df)
    weights = fit_error_model(
        pairs_df.filter(f"event_ts < {timestamp_literal(cutoff)}")
    )
    # Round to seven decimal places so that floating-point summation order does not change results between runs.
    expected_error = " + ".join(
        [
            "0D",
            *(
                f"{weight:.7f}D * {feature}"
                for weight, feature in zip(weights, ERROR_FEATURES)
            ),
        ]
    )
    return pairs_df.filter(f"event_ts >= {timestamp_literal(cutoff)}").selectExpr(
        *REVISION_KEY,
        "forecast_temperature",
        "settled_temperature",
        f"forecast_temperature - ({expected_error}) AS corrected_temperature",
    )


def fit_error_model(pairs_df: DataFrame) -> np.ndarray:
    """Fit least-squares weights for a prefix of ERROR_FEATURES.

    All features are used if they beat the lead-time baseline by more than MIN_GAIN in cross-validation by day.
    Returns an empty array if there are fewer than two distinct lead times.
    """
    exprs = [*ERROR_FEATURES, "forecast_temperature - settled_temperature"]
    indices = range(len(exprs))
    examples_df = pairs_df.selectExpr(
        f"pmod(unix_date(date(event_ts)), {NUM_FOLDS}) AS fold",
        *(f"{expr} AS v{i}" for i, expr in enumerate(exprs)),
    )
    product_exprs = ", ".join(
        f"sum(v{min(i, j)} * v{max(i, j)})" for i in indices for j in indices
    )
    aggregations = named_columns(
        products=f"array({product_exprs})", least_lead="min(v1)", most_lead="max(v1)"
    )
    fold_stats = sorted(examples_df.groupBy("fold").agg(*aggregations).collect())
    if (
        len({lead for row in fold_stats for lead in (row.least_lead, row.most_lead)})
        < 2
    ):
        return np.zeros(0)

    fold_grams = [
        np.reshape(row.products, (len(exprs), len(exprs))) for row in fold_stats
    ]
    total_gram = sum(fold_grams)

    def compute_cv_error(num_features: int) -> float:
        return sum(
            _squared_error(gram, _solve_least_squares(total_gram - gram, num_features))
            for gram in fold_grams
        )

    use_all_features = compute_cv_error(len(ERROR_FEATURES)) < (
        1 - MIN_GAIN
    ) * compute_cv_error(2)
    return _solve_least_squares(
        total_gram, len(ERROR_FEATURES) if use_all_features else 2
    )


def predict_rain(hourly_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of rain in the next hour, for each hour at or after `cutoff` whose next hour is known.

    The probability is the next-hour rain rate among training examples with the same features. Each finer feature
    group is smoothed towards its parent's estimate, so rare and unseen combinations back off to coarser groups.
    """
    is_training = named_columns(is_training=f"event_ts < {timestamp_literal(cutoff)}")
    examples_df = materialize(_build_rain_examples(hourly_df).select("*", *is_training))
    features = list(RAIN_FEATURES)
    counts_df = examples_df.groupBy(*features).agg(
        *named_columns(
            seen="count_if(is_training)", wet="count_if(is_training AND next_is_wet)"
        )
    )
    probability = "0.5D"
    for depth in range(1, len(features) + 1):
        window = f"OVER (PARTITION BY {', '.join(features[:depth])})"
        prior_weight = PRIOR_EXAMPLES if depth > 1 else 0
        probability = f"coalesce(try_divide({prior_weight} * {probability} + sum(wet) {window}, {prior_weight} + sum(seen) {window}), 0.5D)"
    model_df = broadcast(
        counts_df.select(*features, *named_columns(wet_probability=probability))
    )
    return (
        examples_df.filter("NOT is_training")
        .join(model_df, features)
        .select(*SLOT_KEY, "next_is_wet", "wet_probability")
    )


def _solve_least_squares(gram: np.ndarray, num_features: int) -> np.ndarray:
    return np.linalg.lstsq(
        gram[:num_features, :num_features], gram[:num_features, -1], rcond=1e-12
    )[0]


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    residual_coeffs = np.zeros(len(gram))
    residual_coeffs[: len(weights)], residual_coeffs[-1] = -weights, 1
    return residual_coeffs @ gram @ residual_coeffs


def _build_rain_examples(hourly_df: DataFrame) -> DataFrame:
    # Partition by offset within the hour, so each window partition has at most one row per calendar hour.
    window = f"OVER (PARTITION BY latitude, longitude, pmod({epoch_micros('event_ts')}, {HOUR}) ORDER BY event_ts)"

    def get_adjacent_precipitation(window_func: str, sign: str) -> str:
        is_adjacent = (
            f"{window_func}(event_ts) {window} = event_ts {sign} INTERVAL 1 HOUR"
        )
        return f"IF({is_adjacent}, {window_func}(precipitation) {window}, NULL)"

    labelled_df = hourly_df.filter(all_not_null([*SLOT_KEY, "precipitation"])).select(
        "*",
        *named_columns(
            next_is_wet=f"{get_adjacent_precipitation('lead', '+')} > 0",
            precipitation_before=get_adjacent_precipitation("lag", "-"),
        ),
    )
    return labelled_df.filter("next_is_wet IS NOT NULL").select(
        *SLOT_KEY, "next_is_wet", *named_columns(**RAIN_FEATURES)
    )
