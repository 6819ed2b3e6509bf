import pytest

from driftwell import cli
from driftwell.sources.forecast_service import RecordedService
from tests.support import (
    assert_same_rows,
    make_forecast_payload,
    create_df,
    create_raw_weather_df,
    responses,
)


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> tuple[int, str]:
        exit_code = cli.main(["--warehouse", warehouse.root, *map(str, args)])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_ingest_query_and_maintenance_commands(run, warehouse, tmp_path):
    (tmp_path / "first.csv").write_text("id,note\n1,early\n")
    (tmp_path / "second.csv").write_text("id,note\n2,later\n")
    (tmp_path / "misfit.csv").write_text("id\nx\n")
    assert run("ingest", tmp_path / "first.csv")[0] == 0
    snapshot_id = warehouse.table("events").history().first().snapshot_id
    assert run("ingest", tmp_path / "misfit.csv")[0] == 1
    assert (
        "rows_written=1" in run("load", tmp_path / "second.csv", "--table", "events")[1]
    )
    assert run("maintain")[0] == 0

    assert run("tables", "raw") == (0, "raw.events\n")
    assert str(snapshot_id) in run("history", "events")[1]
    assert "later" in run("preview", "events")[1]
    snapshot_preview = run("preview", "events", "--snapshot", snapshot_id)[1]
    assert "early" in snapshot_preview and "later" not in snapshot_preview
    assert "distinct_count" in run("profile", "events")[1]
    assert "|3 " in run("sql", "SELECT sum(id) FROM raw_events")[1]
    assert run("history", "absent") == (2, "Table raw.absent does not exist\n")


def test_stream_build_and_report_commands(spark, run, tmp_path):
    responses(spark, make_forecast_payload()).write.parquet(str(tmp_path / "landing"))
    assert (
        run(
            "stream",
            tmp_path / "landing",
            "--job=forecasts",
            "--checkpoint",
            tmp_path / "state",
            "--once",
        )[0]
        == 0
    )
    assert run("build")[0] == 0
    assert "3.0 °C" in run("report", "figures")[1]


def test_feed_loads_target_table_and_preview_exports_all_rows(spark, run, tmp_path):
    responses(spark, *[make_forecast_payload()] * 1_001).write.parquet(
        str(tmp_path / "landing")
    )
    stream_args = (
        "--landing",
        tmp_path / "landing",
        "--checkpoint",
        tmp_path / "state",
        "--once",
    )
    assert (
        run(
            "feed",
            *stream_args,
            "--namespace=live",
            "--table=forecasts",
            "--retention-days=1",
        )[0]
        == 0
    )
    assert (
        run(
            "--output", tmp_path / "all", "preview", "live.forecasts", "--at=2024-04-01"
        )[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "all")).count() == 2_002


def test_build_reads_nested_directories_and_retract_repairs_models(
    spark, run, warehouse, tmp_path
):
    create_raw_weather_df(spark, {}).drop("temperature_2m").write.parquet(
        str(tmp_path / "tree" / "old")
    )
    newer_df = create_raw_weather_df(
        spark, {"temperature_2m": 7.0, "fetched_at": "2024-03-02"}
    )
    newer_df.selectExpr("* EXCEPT (latitude)", "string(latitude)").write.parquet(
        str(tmp_path / "tree" / "a" / "new")
    )
    assert run("build", "--source", tmp_path / "tree")[0] == 0
    assert "7.0 °C" in run("report", "figures")[1]

    warehouse.table("weather_events").append(
        create_raw_weather_df(spark, {"temperature_2m": 2.0})
    )
    assert (
        run("retract", warehouse.table("weather_events").append(newer_df).snapshot_id)[
            0
        ]
        == 0
    )
    assert "2.0 °C" in run("report", "figures")[1]


def test_watch_loads_each_file_once(run, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, text in {
        "a.csv": "id\n1\n",
        "b.json": '[{"id": 2, "note": "x"}]',
    }.items():
        (tmp_path / "inbox" / name).write_text(text)
        assert (
            run(
                "watch",
                tmp_path / "inbox",
                "--checkpoint",
                tmp_path / "state",
                "--once",
            )[0]
            == 0
        )
    assert_same_rows(warehouse.table("events").read(), [(1, None), (2, "x")])


def test_poll_writes_responses_to_table_or_landing_directory(
    spark, run, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli,
        "LiveService",
        lambda url: RecordedService(responses(spark, make_forecast_payload())),
    )
    locations_df = create_df(
        spark,
        "location_id long, latitude double, longitude double",
        [(1, 48.0, 18.0), (2, 0.0, 0.0)],
    )
    locations_df.write.parquet(str(tmp_path / "places"))
    poll_args = ("poll", tmp_path / "places", "--url", "https://forecasts.invalid")

    assert "no_answer" in run(*poll_args, "--landing", tmp_path / "landing")[1]
    assert list(tmp_path.glob("landing/*/*.parquet")) and not warehouse.tables()
    assert run(*poll_args)[0] == 0
    assert warehouse.table("weather_events").read().count() == 2
