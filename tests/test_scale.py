"""Tests for the query plan properties and scratch directory handling that large jobs depend on."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from driftwell.operators import placement
from driftwell.plans.series import resample_temperatures
from driftwell.plans.weather import staged_hours
from driftwell.queries import feed, history, models, reports, tables, uploads
from driftwell.session import (
    CHECKPOINT_DIR_CONF,
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
    session_setting,
)
from driftwell.sources.dataset import read_dataset
from tests.support import column, get_physical_plan, create_raw_weather_df

HASH_PARTITIONING_PATTERN = r"hashpartitioning\((.*), \d+\)"


@pytest.fixture
def plan_of(spark, medium_lake, monkeypatch):
    """Return a function that gets a query's physical plan with scan rebalancing disabled, as for large inputs."""
    monkeypatch.setattr(placement, "SPREAD_MAX_FILES", 0)
    return lambda query: get_physical_plan(query(spark, medium_lake))


def test_staging_partially_aggregates_revisions_before_single_shuffle(plan_of):
    plan = plan_of(models.weather_staging)
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]
    assert "PushedFilters: [IsNotNull(event_time)]" in plan


def test_report_scan_prunes_unused_columns(plan_of):
    columns = re.search(r"FileScan parquet \[(.*?)\]", plan_of(reports.missing_hours))[
        1
    ]
    assert re.sub(r"#\d+", "", columns) == "event_time,latitude,longitude"


def test_time_filters_do_not_reparse_timestamps(plan_of):
    assert plan_of(reports.current_conditions).count("RLIKE") == 2


@pytest.mark.parametrize(
    "query", [history.revision_history, history.conflicting_revisions]
)
def test_revision_deduplication_and_window_share_one_shuffle(plan_of, query):
    assert plan_of(query).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [uploads.infer_upload_schemas, uploads.parse_json_columns, feed.forecast_variables],
)
def test_parsing_avoids_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    ("query", "shuffled_by"),
    [
        (models.weather_staging, ["_key_hash, event_ts, latitude, longitude"]),
        (uploads.infer_upload_schemas, []),
        (tables.approx_column_cardinality, []),
    ],
)
def test_rebalancing_adds_no_scan_or_hash_shuffle(
    spark, medium_lake, query, shuffled_by
):
    plan = re.sub(r"#\d+L?", "", get_physical_plan(query(spark, medium_lake)))
    assert plan.count("FileScan") == 1
    assert [
        keys.replace("_groupingexpression", "_key_hash")
        for keys in re.findall(HASH_PARTITIONING_PATTERN, plan)
    ] == shuffled_by


def test_sample_preview_uses_broadcast_join_before_shuffle(spark, medium_lake):
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(tables.sample_preview(spark, medium_lake)).rpartition(
            "hashpart"
        )[2]
    )


def test_long_gap_fill_is_distributed_across_partitions(spark):
    boundary_rows = [
        {"event_time": f"{year}-01-01T00:00", "temperature_2m": 1.0}
        for year in (2024, 2124)
    ]
    resampled_df = resample_temperatures(
        staged_hours(create_raw_weather_df(spark, *boundary_rows))
    )
    assert (
        max(column(resampled_df.groupBy(spark_partition_id()).count(), "count"))
        < 300_000
    )


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(reports.daily_extremes))


def test_single_row_group_is_rebalanced_despite_key_skew(spark):
    skewed_df = spark.range(0, 80_000, 1, 1).selectExpr("id", "'same' AS key")
    cores = min(spark.sparkContext.defaultParallelism, 8)
    partition_counts_df = (
        placement.rebalance_scan(materialize(skewed_df))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(column(partition_counts_df, "count")) <= 2 * 80_000 / cores

    stored_df = materialize(skewed_df)
    for df in (
        skewed_df,
        stored_df.distinct(),
        stored_df.groupBy("id").count(),
        stored_df.join(skewed_df, "id", "left"),
    ):
        assert placement.rebalance_scan(df).columns == df.columns
        assert placement.rebalance_scan(df).count() == 80_000
    repartitioned_df = materialize(skewed_df.repartition(cores))
    assert placement.rebalance_scan(repartitioned_df) is repartitioned_df


def test_large_dataframe_is_not_broadcast(spark, medium_lake, monkeypatch):
    def get_join_plan() -> str:
        locations_df = read_dataset(spark, medium_lake, "locations")
        return get_physical_plan(
            locations_df.join(placement.broadcast_if_small(locations_df), "location_id")
        )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "BroadcastHashJoin" in get_join_plan()
        monkeypatch.setattr(placement, "BROADCAST_BYTES", 100)
        assert "BroadcastHashJoin" not in get_join_plan()


def test_scratch_scope_deletes_only_its_own_directories(spark):
    def create_dir() -> Path:
        return Path(create_scratch_dir(spark, "test").removeprefix("file:"))

    unscoped_dir = create_dir()
    with scratch_scope():
        scoped_dirs = [create_dir(), *run_concurrently(spark, [create_dir])]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        create_scratch_dir(cluster_session, "test")
