"""Test that each stream matches the batch result after a mid-batch failure and restart."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from driftwell.plans import alerts, feed, ingest, models
from driftwell.plans.weather import RAW_TABLE
from driftwell.queries import load_expected_sql
from driftwell.session import session_setting
from driftwell.sources.dataset import dataset_path, read_log
from driftwell.sources.forecast_payloads import FEED_COLUMNS
from driftwell.sources.forecast_service import RecordedService
from driftwell.streaming import ingest as ingest_streams
from driftwell.streaming import weather as weather_streams
from driftwell.streaming.runner import Landing
from driftwell.tables.history import describe_snapshots
from driftwell.tables.versions import Version
from tests import plain_uploads
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_forecast_payload,
    create_df,
    responses,
    stopping_before_commit,
)


@pytest.fixture
def replay(warehouse, tmp_path):
    """Return a function that streams three batches. The second fails before committing `table` and is replayed."""

    def run(start_stream, batches: list, table: str):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        landing = Landing(
            str(landing_dir),
            str(tmp_path / "checkpoint"),
            interval=None,
            max_files_per_batch=1,
        )
        pq.write_table(batches[0], landing_dir / "0.parquet")
        start_stream(warehouse, landing).awaitTermination()
        pq.write_table(batches[1], landing_dir / "1.parquet")
        with stopping_before_commit(table):
            start_stream(warehouse, landing).awaitTermination()
        pq.write_table(batches[2], landing_dir / "2.parquet")
        start_stream(warehouse, landing).awaitTermination()
        return warehouse.table(table).read()

    return run


def split_table_round_robin(lake: str, name: str) -> list:
    """Split a table round-robin into three batches, so that each key's rows arrive out of order."""
    arrow_table = pq.read_table(dataset_path(lake, name))
    return [arrow_table[offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    ("follow", "source", "table", "statement"),
    [
        (
            weather_streams.follow_latest_hours,
            RAW_TABLE,
            models.HOURLY_TABLE,
            "weather_staging",
        ),
        (
            weather_streams.follow_daily_figures,
            RAW_TABLE,
            models.LIVE_DAILY_TABLE,
            "weather_daily",
        ),
        (
            weather_streams.follow_without_repeats,
            RAW_TABLE,
            RAW_TABLE,
            "rows_without_repeats",
        ),
        (
            weather_streams.follow_alerts,
            RAW_TABLE,
            alerts.ALERTS_TABLE,
            "weather_alerts",
        ),
        (
            ingest_streams.follow_feed_health,
            "forecast_responses",
            ingest_streams.HEALTH_TABLE,
            "hourly_feed_health",
        ),
    ],
)
def test_restarted_stream_matches_batch_result(
    replay, rough_lake, follow, source, table, statement
):
    assert_matches_sql(
        replay(follow, split_table_round_robin(rough_lake, source), table),
        load_expected_sql(statement),
        rough_lake,
    )


def test_responses_are_loaded_or_rejected_exactly_once(replay, warehouse, rough_lake):
    rejects_df = replay(
        ingest_streams.follow_forecasts,
        split_table_round_robin(rough_lake, "forecast_responses"),
        feed.REJECTS_TABLE,
    )
    raw_df = warehouse.table(RAW_TABLE).read()
    assert_matches_sql(
        raw_df.select(*FEED_COLUMNS), load_expected_sql("forecast_ingest"), rough_lake
    )
    assert_matches_sql(
        rejects_df.select(*feed.REJECT_COLUMNS),
        load_expected_sql("forecast_rejects"),
        rough_lake,
    )


@pytest.mark.parametrize(
    "stopped_table", ["live.forecasts", "audit:clock_of_live_forecasts"]
)
def test_feed_runs_nightly_maintenance_across_restarts(
    spark, replay, warehouse, rough_lake, stopped_table
):
    warehouse.table(RAW_TABLE).adopt(
        dataset_path(rough_lake, RAW_TABLE), read_log(spark, rough_lake, RAW_TABLE)
    )
    # This table intentionally references missing data files.
    warehouse.table("ops.broken").commit(
        lambda _: Version(columns={"id": "long"}, data=["data/missing"])
    )
    forecast_responses = pq.read_table(
        dataset_path(rough_lake, "forecast_responses")
    ).sort_by("fetch_id")
    start_stream = partial(
        ingest_streams.follow_forecasts,
        table="live.forecasts",
        upkeep=feed.MaintenanceSchedule(),
    )
    replay(
        start_stream,
        [forecast_responses[:5], forecast_responses[5:-20], forecast_responses[-20:]],
        stopped_table,
    )

    raw_snapshots_df, live_snapshots_df = (
        describe_snapshots(warehouse.table(name))
        for name in (RAW_TABLE, "live.forecasts")
    )
    retained_df = raw_snapshots_df.union(live_snapshots_df).selectExpr(
        "full_name",
        "snapshot_id AS load_id",
        "timestamp_ms",
        "rows_added",
        "total_rows",
    )
    assert_matches_sql(
        retained_df, load_expected_sql("loads_after_nightly_upkeep"), rough_lake
    )


def test_upload_receipts_are_unchanged_by_batch_replay(replay, warehouse, medium_lake):
    uploads = pq.read_table(dataset_path(medium_lake, "uploads")).sort_by(
        [(name, "ascending") for name in ingest.ARRIVAL_ORDER]
    )
    expected = plain_uploads.load(uploads.to_pylist())
    receipts_df = replay(
        ingest_streams.follow_uploads,
        [uploads[:3], uploads[3:-50], uploads[-50:]],
        ingest.RECEIPTS_TABLE,
    )

    assert_same_rows(receipts_df.select(*ingest.RECEIPT_COLUMNS), expected.receipts)
    for name, rows in expected.rows.items():
        assert warehouse.table(name).read().count() == len(rows)


@pytest.mark.parametrize("source", ["landing", "service"])
def test_interval_stream_triggers_immediately_and_stays_active(
    spark, warehouse, tmp_path, source
):
    responses_df = responses(spark, make_forecast_payload())
    landing = Landing(
        str(tmp_path / "landing"), str(tmp_path / "checkpoint"), interval="1000 days"
    )
    if source == "landing":
        responses_df.write.parquet(f"{landing.folder}/first")
        stream = ingest_streams.follow_forecasts(warehouse, landing)
    else:
        locations_df = create_df(
            spark,
            "location_id long, latitude double, longitude double",
            [(1, 48.0, 18.0)],
        )
        service = RecordedService(responses_df)
        stream = ingest_streams.start_polling_stream(
            warehouse, locations_df, service, landing.checkpoint, landing.interval
        )
    try:
        for _ in range(240):
            if stream.lastProgress or stream.awaitTermination(0.5):
                break
        assert stream.isActive
        assert warehouse.table(RAW_TABLE).read().count() == 2
    finally:
        stream.stop()


def test_zero_byte_uploads_get_one_receipt_each(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "dropped"
    landing_dir.mkdir()
    landing = Landing(str(landing_dir), str(tmp_path / "checkpoint"), interval=None)
    for batch in (
        {"full 100%+.csv": "a\n1\n", "blank 100%+.csv": ""},
        {"blank.json": ""},
    ):
        for name, text in batch.items():
            (landing_dir / name).write_text(text)
        with session_setting(
            spark, "spark.sql.streaming.fileSource.log.compactInterval", "2"
        ):
            ingest_streams.start_upload_stream(warehouse, landing).awaitTermination()

    assert_same_rows(
        warehouse.table(ingest.RECEIPTS_TABLE).read().select("file_name", "status"),
        [
            ("full 100%+.csv", "loaded"),
            ("blank 100%+.csv", "unparsable"),
            ("blank.json", "unparsable"),
        ],
    )
