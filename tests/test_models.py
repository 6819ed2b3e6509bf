import hashlib
from datetime import date, datetime

import pytest

from driftwell.errors import SnapshotNotFoundError
from driftwell.plans import dashboard, models, quality, retraction, storage
from driftwell.plans.weather import RAW_TABLE, staged_hours, cast_raw_rows
from driftwell.queries.tables import MAINTENANCE_CLOCK
from driftwell.sources.dataset import read_dataset
from driftwell.tables.history import table_as_of_snapshot
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    create_raw_weather_df,
    stopping_before_commit,
)


def test_staging_keeps_latest_revision_including_nulls(spark):
    raw_df = create_raw_weather_df(
        spark,
        {
            "fetched_at": "2024-03-01T06:00+02:00",
            "temperature_2m": 9.0,
            "precipitation": 1.0,
        },
        {
            "fetched_at": "2024-03-01T04:30Z",
            "event_time": "2024-03-01 06:00:00+01:00",
            "precipitation": 0.5,
        },
        {"fetched_at": "unknown", "temperature_2m": 30.0},
    )
    assert_same_rows(
        staged_hours(raw_df).select("temperature_2m", "precipitation"), [(None, 0.5)]
    )


def test_event_id_hashes_normalized_key_values(spark):
    raw_df = create_raw_weather_df(
        spark,
        {
            "event_time": "2024-03-01T05:00:01.250",
            "latitude": -0.0,
            "longitude": 0.0001,
        },
    )
    assert column(staged_hours(raw_df), "event_id") == [
        hashlib.md5(b"2024-03-01 05:00:01.25|0.0|0.0001").hexdigest()
    ]


def test_typed_and_missing_source_columns_are_accepted(spark):
    raw_df = create_df(
        spark,
        "event_time timestamp_ntz, weather_code double, latitude int",
        [(datetime(2024, 3, 1), 2.5, 48)],
    )
    typed_df = cast_raw_rows(raw_df).select(
        "event_ts", "weather_code", "latitude", "longitude", "fetched_at"
    )
    assert_same_rows(typed_df, [(datetime(2024, 3, 1), 3, 48.0, None, None)])


def test_build_publishes_views_and_overwrites_daily_table(spark, warehouse):
    models.build_models(
        warehouse, create_raw_weather_df(spark, {"event_time": "2023-01-01"})
    )
    days = [date(2024, 3, day_of_month) for day_of_month in (3, 2, 1)]
    daily_df = models.build_models(
        warehouse,
        create_raw_weather_df(
            spark, *({"event_time": str(day)} for day in sorted(days))
        ),
    )

    assert [row.event_date for row in daily_df.collect()] == days
    assert [
        row.event_date for row in dashboard.precipitation_totals(daily_df).collect()
    ] == sorted(days)
    assert [
        row.event_date for row in dashboard.highs_and_lows(daily_df).collect()
    ] == sorted(days * 2)
    for view in (models.SOURCE_VIEW, models.STAGING_VIEW, models.DAILY_VIEW):
        assert spark.sql(f"SELECT * FROM {view}").count() == 3


def test_clean_rows_pass_all_checks_after_quarantine(spark, warehouse, rough_lake):
    raw_df = read_dataset(spark, rough_lake, RAW_TABLE)
    quarantined_df = quality.quarantine_invalid_rows(warehouse, raw_df)
    clean_df = warehouse.table(quality.CLEAN_TABLE).read()
    assert_same_rows(clean_df.union(quarantined_df.drop("reason")), raw_df)
    assert (
        column(models.build_and_check_models(warehouse, clean_df), "passed")
        == [True] * 9
    )


def test_refresh_retry_after_failure_lowers_max_and_skips_unaffected_partitions(
    spark, warehouse
):
    initial_df = create_raw_weather_df(
        spark,
        {"temperature_2m": 9.0},
        {"event_time": "2024-03-02T05:00", "temperature_2m": 5.0},
    )
    revised_df = staged_hours(
        create_raw_weather_df(
            spark, {"temperature_2m": 4.0, "fetched_at": "2024-03-09"}
        )
    )
    models.refresh_daily(warehouse, staged_hours(initial_df))
    daily_table = warehouse.table(models.LIVE_DAILY_TABLE)
    unaffected_files = daily_table.read(["2024-03-02"]).inputFiles()

    with stopping_before_commit(models.LIVE_DAILY_TABLE):
        models.refresh_daily(warehouse, revised_df)
    assert column(daily_table.read(), "max_temperature_2m") == [5.0, 9.0]
    models.refresh_daily(warehouse, revised_df)
    assert_same_rows(
        daily_table.read().select("max_temperature_2m", "hourly_records"),
        [(4.0, 1), (5.0, 1)],
    )
    assert daily_table.read(["2024-03-02"]).inputFiles() == unaffected_files


def test_backfill_rejects_rows_without_valid_key(spark, warehouse):
    import_df = create_df(
        spark,
        "event_time string, latitude string, longitude string, temperature_2m string",
        [
            ("2024-03-01T05:00", "48.260", "17.94", "1"),
            (None, "1", "1", "2"),
            ("2024-03-01", "north", "1", "3"),
        ],
    )
    models.merge_hours(
        warehouse, staged_hours(create_raw_weather_df(spark, {"temperature_2m": -7.0}))
    )
    models.backfill(warehouse, import_df)

    assert column(warehouse.table(models.HOURLY_TABLE).read(), "temperature_2m") == [
        -7.0
    ]
    assert_same_rows(
        warehouse.table(models.IMPORT_REJECTS_TABLE).read(),
        [
            (None, "1", "1", "2", "bad_time"),
            ("2024-03-01", "north", "1", "3", "no_location"),
        ],
    )


def test_expire_log_is_idempotent(spark, warehouse, small_lake):
    log_df = read_dataset(spark, small_lake, "table_snapshots")
    with stopping_before_commit(f"{storage.LOG_NAMESPACE}.raw.sensor_data"):
        storage.expire_log(warehouse, log_df, MAINTENANCE_CLOCK)
    first_run_df, second_run_df = (
        storage.expire_log(warehouse, log_df, MAINTENANCE_CLOCK) for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)
    assert first_run_df.count() == log_df.count()

    expired_snapshot = first_run_df.filter("outcome = 'expired'").first()
    table = warehouse.table(f"{storage.LOG_NAMESPACE}.{expired_snapshot.full_name}")
    assert expired_snapshot.snapshot_id not in column(table.history(), "snapshot_id")
    with pytest.raises(SnapshotNotFoundError):
        table_as_of_snapshot(table, expired_snapshot.snapshot_id)


def test_retraction_retry_after_failure_restores_previous_revision(spark, warehouse):
    raw_table = warehouse.table(RAW_TABLE)
    raw_table.append(create_raw_weather_df(spark, {"temperature_2m": 1.0}))
    valid_files = raw_table.read().inputFiles()
    raw_table.append(
        create_raw_weather_df(
            spark,
            {"temperature_2m": 9.0, "fetched_at": "2024-03-02"},
            {"event_time": "soon"},
        )
    )
    with stopping_before_commit(RAW_TABLE):
        retraction.retract_loads(warehouse, retraction.find_invalid_loads(warehouse))
    for _ in range(2):
        assert (
            column(
                retraction.retract_loads(
                    warehouse, retraction.find_invalid_loads(warehouse)
                ),
                "passed",
            )
            == [True] * 9
        )

    assert_same_rows(
        retraction.get_daily_with_retractions(warehouse).select(
            "max_temperature_2m", "retracted_rows"
        ),
        [(1.0, 1)],
    )
    assert warehouse.table(retraction.RETRACTED_TABLE).read().count() == 2
    assert raw_table.read().inputFiles() == valid_files
