import itertools
import math
import random
from collections import Counter

import pytest

from driftwell.operators import components, nearest, placement, skew
from driftwell.operators.checks import Check, run_checks
from driftwell.operators.clustering import k_means
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import keep_latest
from driftwell.operators.profile import (
    estimate_cardinality,
    preview,
    profile_columns,
    sample_per_group,
)
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.session import materialize, session_setting
from tests.support import assert_same_rows, column, create_df, find_connected_components


def test_keep_latest_returns_full_row_regardless_of_input_order(spark):
    rows = [
        ("a", 1, 9.0),
        ("a", 2, None),
        ("b", None, 1.0),
        ("b", None, 2.0),
        (None, 1, 3.0),
        (None, None, 4.0),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        latest_df = keep_latest(
            create_df(spark, "key string, version int, value double", input_rows),
            ["key"],
            ["version"],
        )
        assert_same_rows(latest_df, [("a", 2, None), ("b", None, 2.0), (None, 1, 3.0)])


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[int | None]]:
    rng = random.Random(2)
    lengths = {"hot": 300, None: 40, "short": 2, "single": 1}
    return {
        key: rng.choices([None, 1, 2], [5, 3, 1], k=length)
        for key, length in lengths.items()
    }


@pytest.fixture(params=[False, True], ids=["whole", "sliced"])
def sequence_rows(request, spark, series):
    if request.param:
        request.getfixturevalue("thin_slices")
    df = create_df(
        spark,
        "key string, step int, x int",
        [(k, *row) for k, xs in series.items() for row in enumerate(xs)],
    )
    window = RangePartitionedWindow(sample_for_boundaries(df), ["key"], ["step"])
    assert window.is_sliced == request.param
    return window, df


def test_running_aggregates_lag_and_lead_span_range_partitions(sequence_rows, series):
    window, df = sequence_rows
    running_aggs = {"total": ("sum", "x"), "low": ("min", "x"), "high": ("max", "x")}
    expected = []
    for key, values in series.items():
        for step, (lag, value, lead) in enumerate(
            zip([None, *values], values, [*values[1:], None])
        ):
            seen = [x for x in values[: step + 1] if x is not None]
            expected.append(
                (
                    key,
                    step,
                    value,
                    *(agg(seen) if seen else None for agg in (sum, min, max)),
                    lag,
                    lead,
                )
            )
    result_df = window.scan(
        df, running=running_aggs, previous={"earlier": "x"}, following={"later": "x"}
    )
    assert_same_rows(result_df, expected)


def test_runs_span_range_partitions(sequence_rows, series):
    window, df = sequence_rows
    expected = []
    for key, values in series.items():
        for run_no, (value, run) in enumerate(
            itertools.groupby(range(len(values)), values.__getitem__), 1
        ):
            steps = list(run)
            next_step = steps[-1] + 1 if steps[-1] + 1 < len(values) else None
            expected.append(
                (key, steps[0], value, run_no, len(steps), steps[-1], next_step)
            )
    runs_df = window.runs(df, "x")
    assert_same_rows(
        runs_df.select(
            *df.columns, "run_no", "run_length", "run_last.step", "run_next.step"
        ),
        expected,
    )


def groups_by_label(rows) -> set[frozenset]:
    groups = {}
    for *member, label in rows:
        groups.setdefault(label, set()).add(tuple(member))
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize(
    "coalesce", ["true", "false"], ids=["one_partition", "many_partitions"]
)
def test_connected_components_handles_chain_and_star_graphs(spark, coalesce):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(200)]
    star = [(f"s{n}", "s0") for n in range(100)]
    edges_df = create_df(
        spark, "source string, target string", [*chain, *star, *star, ("p0", "p1")]
    )
    sizes = {"c": 201, "s": 100, "p": 2}
    expected = {
        frozenset((f"{prefix}{n}",) for n in range(size))
        for prefix, size in sizes.items()
    }
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", coalesce
    ):
        assert (
            groups_by_label(components.connected_components(edges_df).collect())
            == expected
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [skew.join_groups, skew.join_salted])
def test_skew_joins_match_regular_join_and_distribute_hot_key(
    spark, monkeypatch, join, how
):
    monkeypatch.setattr(placement, "BROADCAST_BYTES", 0)
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 > 0 THEN id END AS key", "id"
    )
    lookup_df = materialize(
        df.groupBy("key")
        .agg(*named_columns(first="min(id)", members="count(*)"))
        .filter("key % 5 > 0")
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_rows = (
            join(df, lookup_df, ["key"], spread_by="id", how=how)
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    assert_same_rows([row[:-1] for row in joined_rows], df.join(lookup_df, "key", how))
    assert (
        max(Counter(row[-1] for row in joined_rows if row.key == 1).values()) < 10_000
    )


def test_grid_components_connect_cells_across_tiles(spark):
    rng = random.Random(3)
    cells = {
        cell for cell in itertools.product(range(-7, 7), repeat=3) if rng.random() < 0.1
    }
    components_df = components.grid_components(
        create_df(spark, "t long, y long, x long", cells), {"t": 4, "y": 2, "x": 8}
    )
    assert groups_by_label(components_df.collect()) == find_connected_components(cells)


def haversine_distance_m(a: tuple, b: tuple) -> int:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return round(
        2
        * 6_371_000
        * math.asin(
            math.sqrt(
                sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
            )
        )
    )


@pytest.mark.parametrize("crowd", [10_000, 4], ids=["one_level", "narrowed"])
def test_nearest_points_matches_brute_force_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearest, "MAX_POINTS_PER_CUBE", crowd)
    rng = random.Random(4)

    def generate_points(count: int) -> list[tuple]:
        polar = [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(count)]
        dateline = [
            (rng.uniform(-2, 2), rng.choice([-1, 1]) * rng.uniform(179, 180))
            for _ in range(count)
        ]
        return (
            polar
            + dateline
            + [(rng.gauss(48, 0.02), rng.gauss(17, 0.02)) for _ in range(count * 3)]
        )

    points = [*generate_points(30), (10.0, 20.1), (10.0, 19.9)]
    query_points = [*generate_points(40), (10.0, 20.0), (48.3, 17.3), (-40.0, 0.0)]
    expected = [(-1, None, None, None)]
    for query_id, query_point in enumerate(query_points):
        distance, point = min(
            (haversine_distance_m(query_point, point), point) for point in points
        )
        expected.append(
            (query_id, *point, distance)
            if distance <= 50_000
            else (query_id, None, None, None)
        )

    invalid_points = [(None, 1.0), (math.nan, 17.0), (10.0, 380.0)]
    query_rows = [
        (query_id, *query_point)
        for query_id, query_point in enumerate([(91.0, 0.0), *query_points], -1)
    ]
    nearest_df = nearest.nearest_points(
        create_df(spark, "id int, latitude double, longitude double", query_rows),
        "id",
        create_df(
            spark, "latitude double, longitude double", points * 2 + invalid_points
        ),
        50_000,
    )
    assert_same_rows(nearest_df, expected)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.0] * 30 + [5.0, 6.0, 9.0], 4), ([0.1] * 9 + [0.7] * 3, 2)],
)
def test_k_means_uses_as_many_clusters_as_distinct_values_allow(
    spark, values, clusters
):
    clustered_df = k_means(
        create_df(spark, "n int, x double", enumerate(values)), ["x"], 4, "n % 4 + 1"
    )
    assert clustered_df.select("x", "cluster_no").distinct().count() == clusters
    assert len(set(column(clustered_df, "cluster_no"))) == clusters


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = create_df(
        spark, "id string", [("a",), ("a",), ("a",), ("",), (None,), (None,)]
    )
    report_df = run_checks(
        {"t": df}, [Check("t", "id", "not_null"), Check("t", "id", "unique")]
    )
    assert_same_rows(
        report_df, [("t", "id", "not_null", 2, False), ("t", "id", "unique", 1, False)]
    )


def test_profiles_treat_nan_and_signed_zero_as_single_values(spark):
    df = create_df(
        spark, "`a.b` double", [(0.0,), (-0.0,), (math.nan,), (math.nan,), (None,)]
    )
    assert_same_rows(
        profile_columns(df), [("a.b", 1, "double", 5, 1, 2, 0.0, math.nan)]
    )
    assert_same_rows(estimate_cardinality(df), [("a.b", 4, 2)])


@pytest.mark.parametrize("limit", [49, 2_001])
def test_preview_limits_are_enforced(spark, limit):
    with pytest.raises(ValueError, match="50 to 2000"):
        preview(spark.range(10), limit)


def test_sample_per_group_is_deterministic_and_samples_duplicates_independently(spark):
    # In every group, half of the rows are duplicates with value -1.
    df = spark.range(40_000).selectExpr(
        "id div 100 AS grp", "IF(id % 100 < 50, -1, id % 100) AS value"
    )
    sample = sample_per_group(df, ["grp"], 10, seed=7).collect()

    assert set(Counter(row.grp for row in sample).values()) == {10}
    assert max(Counter(row for row in sample if row.value >= 0).values()) == 1
    duplicate_counts = Counter(row.grp for row in sample if row.value == -1)
    assert duplicate_counts.total() / len(sample) == pytest.approx(0.5, abs=0.03)
    assert sum(3 <= count <= 7 for count in duplicate_counts.values()) > 0.8 * 400
    assert_same_rows(sample_per_group(df.repartition(3), ["grp"], 10, seed=7), sample)
    assert sorted(sample_per_group(df, ["grp"], 10, seed=8).collect()) != sorted(sample)
