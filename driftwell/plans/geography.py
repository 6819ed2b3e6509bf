"""Spatial weather analysis: rain system tracking and climate clustering."""

from pyspark.sql import DataFrame

from driftwell.functions.numbers import floor_double
from driftwell.functions.times import epoch_hour, from_epoch_hour
from driftwell.operators.clustering import k_means
from driftwell.operators.components import grid_components
from driftwell.operators.frames import named_columns
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.plans.weather import LOCATION, SLOT_KEY, all_not_null, is_plausible
from driftwell.session import materialize

CELLS_PER_DEGREE = 2
# Each tile holds at most 129 * 65 * 65 cell-hours, regardless of the size of the rain system.
_TILE_SIZES = {"hour_no": 128, "cell_row": 64, "cell_column": 64}

CLIMATE_MEANS = {
    "avg_temperature": "temperature_2m",
    "avg_humidity": "relative_humidity_2m",
    "avg_wind_speed": "wind_speed_10m",
    "avg_precipitation": "precipitation",
}


def track_rain_systems(hourly_df: DataFrame) -> DataFrame:
    """Return one row per rain system: a connected component of wet half-degree cells adjacent in space and time."""
    wet_df = materialize(
        hourly_df.filter(f"{all_not_null(SLOT_KEY)} AND precipitation > 0").select(
            *LOCATION,
            "precipitation",
            *named_columns(
                hour_no=epoch_hour("event_ts"),
                cell_row=floor_double(f"(latitude * {CELLS_PER_DEGREE})"),
                cell_column=floor_double(f"(longitude * {CELLS_PER_DEGREE})"),
            ),
        )
    )
    cell_key = ", ".join(_TILE_SIZES)
    aggregations = named_columns(
        origin=f"min(struct({cell_key}))",
        last_hour="max(hour_no)",
        cell_hours=f"count(DISTINCT {cell_key})",
        location_count="count(DISTINCT latitude, longitude)",
        peak_precipitation="max(precipitation)",
    )
    return (
        wet_df.join(
            grid_components(wet_df.select(*_TILE_SIZES).distinct(), _TILE_SIZES),
            list(_TILE_SIZES),
        )
        .groupBy("component")
        .agg(*aggregations)
        .selectExpr(
            f"{from_epoch_hour('origin.hour_no')} AS start_ts",
            f"origin.cell_row / {CELLS_PER_DEGREE} AS start_latitude",
            f"origin.cell_column / {CELLS_PER_DEGREE} AS start_longitude",
            f"{from_epoch_hour('last_hour')} AS end_ts",
            *("cell_hours", "location_count", "peak_precipitation"),
        )
    )


def cluster_by_climate(hourly_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster locations with k-means on their standardized weather means, initialized from temperature buckets."""
    mean_exprs = {
        name: f"avg({metric}) FILTER (WHERE {is_plausible(metric)})"
        for name, metric in CLIMATE_MEANS.items()
    }
    means_df = (
        hourly_df.filter(all_not_null(SLOT_KEY))
        .groupBy(*LOCATION)
        .agg(*named_columns(**mean_exprs))
    )
    climate_df = materialize(
        means_df.filter(all_not_null(list(mean_exprs))).selectExpr(
            "*", "'all' AS scope"
        )
    )

    stats_exprs = (f"struct(avg({name}), stddev_pop({name}))" for name in mean_exprs)
    location_count, *feature_stats = climate_df.selectExpr(
        "count(1)", *stats_exprs
    ).first()
    features = [
        f"(({name} - {mean!r}D) / {stddev!r}D)"
        for name, (mean, stddev) in zip(mean_exprs, feature_stats)
        if location_count and stddev > 1e-12 * abs(mean)
    ]
    window = RangePartitionedWindow(
        sample_for_boundaries(climate_df), ["scope"], ["avg_temperature", *LOCATION]
    )
    ranked_df = materialize(window.scan(climate_df, running={"rank": ("sum", "1")}))
    # Equal-sized buckets, with any remainder going to the first ones, as in NTILE.
    bucket_size, remainder = divmod(location_count, num_clusters)
    bucket_expr = " + ".join(
        [
            "1",
            *(
                f"int(rank > {i * bucket_size + min(i, remainder)})"
                for i in range(1, num_clusters)
            ),
        ]
    )
    return k_means(ranked_df, features or ["0D"], num_clusters, bucket_expr).select(
        *LOCATION, *mean_exprs, "cluster_no"
    )
