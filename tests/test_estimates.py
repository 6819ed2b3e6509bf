"""Tests for queries whose results may vary within bounds or cannot be expressed in SQL."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from driftwell.plans import learning
from driftwell.plans.revisions import forecast_pairs
from driftwell.plans.weather import staged_hours
from driftwell.queries import load_expected_sql, history, reports, tables
from driftwell.tables.maintenance import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from tests.lakes import connect
from tests.support import assert_same_rows, column, create_raw_weather_df

HOUR = timedelta(hours=1)


@pytest.fixture(params=["rough_lake", "medium_lake"])
def lake(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def hours(lake):
    return connect(lake).sql(load_expected_sql("located_hours")).df()


def test_cardinality_estimates_are_within_tolerance(spark, lake):
    estimates = {
        name: counts
        for name, *counts in tables.approx_column_cardinality(spark, lake).collect()
    }
    for exact in (
        connect(lake).sql(load_expected_sql("table_profile")).df().itertuples()
    ):
        non_null_count, approx_distinct_count = estimates.pop(exact.column_name)
        assert non_null_count == exact.row_count - exact.null_count
        assert approx_distinct_count == pytest.approx(
            exact.distinct_count, rel=0.05, abs=2
        )
    assert not estimates


def test_previews_contain_only_source_rows(spark, lake):
    def count_normalized_rows(rows) -> Counter:
        return Counter(
            tuple(repr(v + 0.0 if isinstance(v, float) else v) for v in row)
            for row in rows
        )

    def count_by_location(row_counts: Counter) -> Counter:
        return Counter(row[7:9] for row in row_counts.elements())

    source = count_normalized_rows(connect(lake).sql("FROM weather_events").fetchall())
    preview, sample = (
        count_normalized_rows(query(spark, lake).collect())
        for query in (tables.table_preview, tables.sample_preview)
    )
    assert preview.total() == 500 and preview <= source and sample <= source
    assert count_by_location(sample) == {
        location: min(count, 20)
        for location, count in count_by_location(source).items()
    }


@pytest.mark.usefixtures("thin_slices")
def test_compaction_group_count_and_size_are_bounded(spark, lake):
    groups_df = tables.compaction_groups(spark, lake)
    candidates = connect(lake).sql(
        f"""
        SELECT file_path, full_name, size_bytes FROM data_files JOIN table_snapshots USING (snapshot_id, full_name)
        WHERE size_bytes >= 0 AND size_bytes < {SMALL_FILE_BYTES} QUALIFY count(*) OVER (PARTITION BY full_name) > 1"""
    )
    assert_same_rows(groups_df.drop("group_no"), candidates.fetchall())
    for _, files in groups_df.toPandas().groupby("full_name"):
        group_sizes = files.groupby("group_no").size_bytes.sum()
        assert group_sizes.max() <= TARGET_FILE_BYTES
        assert len(group_sizes) <= 1 + 1.5 * group_sizes.sum() / TARGET_FILE_BYTES


def test_forecast_correction_matches_or_beats_linear_lead_time_baseline(spark, lake):
    pairs = connect(lake).sql(load_expected_sql("forecast_pairs"))
    result_df = history.learn_forecast_correction(spark, lake)
    holdout = pairs.filter(f"event_ts >= '{reports.TRAINING_CUTOFF}'")
    assert_same_rows(
        result_df.drop("corrected_temperature"),
        holdout.select("* EXCLUDE (lead_hours)").fetchall(),
    )

    error_projection = "lead_hours, forecast_temperature - settled_temperature AS error"
    train_df = (
        pairs.filter(f"event_ts < '{reports.TRAINING_CUTOFF}'")
        .select(error_projection)
        .df()
    )
    test_df = holdout.select(error_projection).df()
    baseline_residuals = test_df.error - np.polyval(
        np.polyfit(train_df.lead_hours, train_df.error, 1), test_df.lead_hours
    )
    residuals = [
        row.corrected_temperature - row.settled_temperature
        for row in result_df.collect()
    ]
    assert np.linalg.norm(residuals) <= 1.05 * np.linalg.norm(baseline_residuals)


def test_models_without_training_examples_fall_back(spark):
    raw_df = create_raw_weather_df(
        spark,
        {"temperature_2m": 4.0},
        {"temperature_2m": 6.0, "precipitation": 0.0, "fetched_at": "2024-03-02"},
        {"event_time": "2024-03-01T06:00", "precipitation": 1.0},
    )
    cutoff = datetime(2000, 1, 1)
    assert column(
        learning.correct_forecasts(forecast_pairs(raw_df), cutoff),
        "corrected_temperature",
    ) == [4.0]
    assert column(
        learning.predict_rain(staged_hours(raw_df), cutoff), "wet_probability"
    ) == [0.5]
