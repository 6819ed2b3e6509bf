"""Exact geospatial nearest-neighbour search within a radius, without a cross join.

Points are bucketed into cubes by their Cartesian coordinates, which avoids special cases at the poles and the
antimeridian. Each query location searches the eight surrounding cubes. While any cube holds too many points, the cubes
are subdivided and each location prunes those that cannot contain its nearest point.
"""

from pyspark.sql import DataFrame

from driftwell.operators.frames import named_columns
from driftwell.session import materialize

EARTH_RADIUS_M = 6_371_000
MAX_POINTS_PER_CUBE = 128

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]
_SUBDIVISION_FACTOR = 4
# Distances are rounded to whole metres, so a slightly farther point may still win a tie.
_TOLERANCE_M = 2


def great_circle_m(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Build a SQL expression for the haversine distance in metres between two coordinates."""
    haversine = f"""pow(sin(radians({other_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({other_latitude}))
        * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"""
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D))))"


def nearest_points(
    locations_df: DataFrame, key: str, points_df: DataFrame, radius_m: int
) -> DataFrame:
    """Return grid_latitude, grid_longitude and distance_m of each location's nearest point, or nulls if unmatched.

    Both inputs need latitude and longitude columns. Invalid coordinates never match. Ties go to the smaller coordinates.
    """
    grid_df = materialize(
        _to_cartesian(points_df.select("latitude", "longitude").distinct(), "grid_")
    )
    search_radius_m = radius_m + _TOLERANCE_M
    side = 2.0 * search_radius_m
    candidates_df = _to_cartesian(locations_df, "", key)
    for axis in _AXES:
        first_cube = f"floor(({axis} - {search_radius_m}) / {side}D)"
        candidates_df = candidates_df.selectExpr(
            "*", f"explode(array({first_cube}, {first_cube} + 1)) AS cube_{axis}"
        )

    while side > 1 and _has_oversized_cube(grid_df, side):
        candidates_df = materialize(
            _refine_candidates(candidates_df, key, grid_df, side, radius_m)
        )
        side /= _SUBDIVISION_FACTOR

    distance_expr = great_circle_m(
        "latitude", "longitude", "grid_latitude", "grid_longitude"
    )
    nearest_df = (
        candidates_df.join(_assign_cubes(grid_df, side), _CUBE_COLUMNS)
        .selectExpr("*", f"bigint(round({distance_expr})) AS distance_m")
        .filter(f"distance_m <= {radius_m}")
        .groupBy(key)
        .agg(
            *named_columns(
                best="min(struct(distance_m, grid_latitude, grid_longitude))"
            )
        )
    )
    joined_df = locations_df.select(key).join(nearest_df, key, "left")
    return joined_df.select(
        key, "best.grid_latitude", "best.grid_longitude", "best.distance_m"
    )


def _to_cartesian(rows: DataFrame, prefix: str, *keep: str) -> DataFrame:
    columns = {
        "latitude": "latitude",
        "longitude": "longitude",
        "x": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
        "y": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
        "z": f"{EARTH_RADIUS_M} * sin(radians(latitude))",
    }
    valid_df = rows.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    return valid_df.selectExpr(
        *keep,
        *(f"{expression} AS {prefix}{name}" for name, expression in columns.items()),
    )


def _assign_cubes(grid_df: DataFrame, side: float, name: str = "cube") -> DataFrame:
    return grid_df.selectExpr(
        "*", *(f"floor(grid_{axis} / {side}D) AS {name}_{axis}" for axis in _AXES)
    )


def _has_oversized_cube(grid_df: DataFrame, side: float) -> bool:
    return (
        not _assign_cubes(grid_df, side)
        .groupBy(*_CUBE_COLUMNS)
        .count()
        .filter(f"count > {MAX_POINTS_PER_CUBE}")
        .isEmpty()
    )


def _refine_candidates(
    candidates_df: DataFrame, key: str, grid_df: DataFrame, side: float, radius_m: int
) -> DataFrame:
    """Subdivide candidate cubes, pruning subcubes whose bounding box lies beyond the radius or the nearest known point."""
    bounds = {
        f"{bound}_{axis}": f"{bound}(grid_{axis})"
        for bound in ("min", "max")
        for axis in _AXES
    }
    subcubes_df = (
        _assign_cubes(_assign_cubes(grid_df, side), side / _SUBDIVISION_FACTOR, "part")
        .groupBy(*_CUBE_COLUMNS, *(f"part_{axis}" for axis in _AXES))
        .agg(*named_columns(member="min(struct(grid_x, grid_y, grid_z))", **bounds))
    )
    bbox_distance_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in _AXES
    )
    point_distance_sq = " + ".join(
        f"pow(member.grid_{axis} - {axis}, 2)" for axis in _AXES
    )
    return (
        candidates_df.join(subcubes_df, _CUBE_COLUMNS)
        .selectExpr(
            "*", f"min(sqrt({point_distance_sq})) OVER (PARTITION BY {key}) AS known_m"
        )
        .filter(
            f"sqrt({bbox_distance_sq}) <= least(known_m, {radius_m}) + {_TOLERANCE_M}"
        )
        .selectExpr(
            key,
            "latitude",
            "longitude",
            *_AXES,
            *(f"part_{axis} AS cube_{axis}" for axis in _AXES),
        )
    )
