import io
from datetime import timedelta
from unittest import mock
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from driftwell.plans import feed, models
from driftwell.plans.further_variables import MAX_TABLE_COLUMNS
from driftwell.plans.weather import RAW_TABLE
from driftwell.sources import forecast_service
from driftwell.sources.forecast_payloads import (
    FEED_COLUMNS,
    explode_hourly_rows,
    parse_responses,
)
from driftwell.sources.forecast_service import LiveService
from driftwell.tables.versions import BatchId
from tests.support import (
    START_TIME,
    assert_same_rows,
    column,
    make_forecast_payload,
    create_df,
    responses,
)

COORDINATES_JSON = '"latitude":1,"longitude":2'
# Synthetic payloads, most of them intentionally invalid, mapped to the expected reject reason.
REJECT_REASON_BY_PAYLOAD = {
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "<html>": "bad_json",
    f"[{make_forecast_payload()}]": "bad_json",
    make_forecast_payload()[:-1]: "bad_json",
    make_forecast_payload() + "}": "bad_json",
    make_forecast_payload() + make_forecast_payload(): "bad_json",
    make_forecast_payload().replace("3.5", "NaN"): "bad_json",
    f'{{{COORDINATES_JSON},"hourly":{{"a":1}},}}': "bad_json",
    "{}": "no_location",
    '{"hourly":5,"latitude":"1","longitude":2}': "no_location",
    '{"Latitude":1,"longitude":2,"hourly":{"a":[1]}}': "no_location",
    f'{{{COORDINATES_JSON},"hourly":{{"a":[1]}},"latitude":null}}': "no_location",
    f"{{{COORDINATES_JSON}}}": "no_hourly",
    f'{{{COORDINATES_JSON},"hourly":{{}}}}': "no_hourly",
    f'{{{COORDINATES_JSON},"hourly":[[1]]}}': "no_hourly",
    f'{{{COORDINATES_JSON},"hourly":{{"a":[1],"b":null}}}}': "no_hourly",
    f'{{"hourly":{{"a":"[1]","b":[1]}},{COORDINATES_JSON}}}': "no_hourly",
    f'{{{COORDINATES_JSON},"hourly":{{"a":[1],"b":[]}}}}': "ragged",
    f'{{{COORDINATES_JSON},"hourly":{{"a":[],"b":[]}}}}': "no_hours",
    f'{{{COORDINATES_JSON},"hourly":{{"a":[1,2],"b":[1],"a":[3]}}}}': None,
    f' {{"hourly":7,{COORDINATES_JSON},"hourly":{{"a":0,"a":[[1]]}}}}\n': None,
}


def test_invalid_responses_get_first_matching_reject_reason(spark):
    failures = [
        {"http_status": None, "payload": make_forecast_payload()},
        {"http_status": 300, "payload": make_forecast_payload()},
    ]
    parsed_rows = (
        parse_responses(responses(spark, *REJECT_REASON_BY_PAYLOAD, *failures))
        .orderBy("fetch_id")
        .collect()
    )
    assert {
        row.payload: row.reason for row in parsed_rows[:-2]
    } == REJECT_REASON_BY_PAYLOAD
    assert [row.reason for row in parsed_rows[-2:]] == ["no_answer", "http_error"]


def test_wrong_type_or_overflowing_elements_become_null(spark):
    payload = """{"timezone": 5, "latitude": 1, "longitude": -2.5, "hourly": {
        "time": ["as written", 7, null], "temperature_2m": [0, 0, 0], "temperature_2m": ["3.5", 1e999, -4],
        "relative_humidity_2m": [60.5, 1e19, true], "weather_code": [-2.5, [3], 9007199254740993]}}"""
    shared_values = (None, 1.0, -2.5, "UTC", "2024-03-01T00:00:00.000000+00:00")
    assert_same_rows(
        explode_hourly_rows(parse_responses(responses(spark, payload))),
        [
            (0, 1, "as written", None, 61, None, None, -3, *shared_values),
            (0, 2, None, None, None, None, None, None, *shared_values),
            (0, 3, None, -4.0, None, None, None, 9007199254740993, *shared_values),
        ],
    )


def test_extra_variables_become_columns_and_invalid_responses_are_quarantined(
    spark, warehouse
):
    feed.load_responses(warehouse, responses(spark, make_forecast_payload(), "<html>"))
    extended_payload = make_forecast_payload(
        cloud_cover=[80, 90],
        sunrise=["06:30", None],
        latitude=[1, 2],
        Cloud_Cover=[3, 4],
    )
    load_result = feed.load_responses(
        warehouse, responses(spark, extended_payload, first_id=2)
    )

    raw_table = warehouse.table(RAW_TABLE)
    assert (
        load_result.rows_written,
        len(load_result.drift.new_columns),
        raw_table.history().count(),
    ) == (2, 4, 2)
    assert_same_rows(
        raw_table.read().select("fetch_id", "latitude", "cloud_cover", "sunrise"),
        [
            (0, 48.26, None, None),
            (0, 48.26, None, None),
            (2, 48.26, 80.0, "06:30"),
            (2, 48.26, 90.0, None),
        ],
    )
    renamed_columns = [
        name
        for name in load_result.drift.new_columns
        if name.lower().startswith(("cloud_cover_", "latitude_"))
    ]
    assert_same_rows(
        raw_table.read().filter("fetch_id = 2").select(*renamed_columns),
        [(3.0, 1.0), (4.0, 2.0)],
    )
    assert_same_rows(
        warehouse.table(feed.REJECTS_TABLE).read().select("reason", "payload"),
        [("bad_json", "<html>")],
    )


def get_extra_variable_values(warehouse) -> set[tuple]:
    """Return extra variable values from the raw and unmapped-values tables as (fetch_id, slot_no, name, text)."""
    rows = [row.asDict() for row in warehouse.table(RAW_TABLE).read().collect()]
    values = {
        (row["fetch_id"], row["slot_no"], name, str(value).lower().removesuffix(".0"))
        for row in rows
        for name, value in row.items()
        if name not in FEED_COLUMNS and value is not None
    }
    unmapped_table = warehouse.table(feed.UNMAPPED_VALUES_TABLE)
    return values | {
        row[1:]
        for row in (unmapped_table.read().collect() if unmapped_table.exists() else [])
    }


@pytest.mark.parametrize(
    "batches",
    [[[0, 1]], [[0], [1]], [[1], [0]]],
    ids=["together", "text_first", "numbers_first"],
)
def test_preserves_extra_variable_names_and_values(spark, warehouse, batches):
    hourly_inputs = [
        {"uv": ["low", "high"], "is_day": [True, False]},
        {"uv": [3, 4], "temperature_850hPa": [-2.5, None]},
    ]
    for fetch_ids in batches:
        feed.load_responses(
            warehouse,
            responses(
                spark,
                *(make_forecast_payload(**hourly_inputs[n]) for n in fetch_ids),
                first_id=fetch_ids[0],
            ),
        )
    assert get_extra_variable_values(warehouse) == {
        (fetch_id, slot_no, name, str(value).lower())
        for fetch_id, hourly in enumerate(hourly_inputs)
        for name, series in hourly.items()
        for slot_no, value in enumerate(series, 1)
        if value is not None
    }
    columns = warehouse.table(RAW_TABLE).version().columns
    assert (columns["is_day"], columns["temperature_850hPa"]) == ("boolean", "double")


def test_response_exceeding_column_limit_loads_with_other_responses(spark, warehouse):
    wide_payload = make_forecast_payload(
        **{f"v{i}": [i, None] for i in range(10_001)}, uv=[1, None]
    )
    for batch_number, payloads in enumerate(
        [
            [make_forecast_payload(uv=[2, None]), wide_payload],
            [make_forecast_payload(late=[3, None])],
        ]
    ):
        feed.load_responses(
            warehouse,
            responses(spark, *payloads, first_id=2 * batch_number),
            batch=BatchId("feed", batch_number),
        )
    raw_df = warehouse.table(RAW_TABLE).read()
    assert column(raw_df.filter("slot_no = 1"), "uv") == [None, 1.0, 2.0]
    assert (
        len(raw_df.columns) == MAX_TABLE_COLUMNS
        and len(get_extra_variable_values(warehouse)) == 10_004
    )


def test_reloading_responses_leaves_daily_aggregates_unchanged(spark, warehouse):
    for _ in range(2):
        daily_df = feed.run_daily_pipeline(
            warehouse,
            responses(
                spark,
                make_forecast_payload(),
                make_forecast_payload(temperature_2m=[1, 2]),
            ),
        )
        assert_same_rows(
            daily_df.select("avg_temperature_2m", "hourly_records"), [(1.5, 2)]
        )
    assert (
        column(warehouse.table(models.CHECK_RESULTS_TABLE).read(), "passed")
        == [True] * 9
    )


def test_backlog_loads_before_and_after_nightly_run(spark, warehouse):
    nightly_run_time = START_TIME + timedelta(minutes=3)
    report = feed.process_backlog(
        warehouse,
        responses(
            spark,
            make_forecast_payload(),
            "bad",
            make_forecast_payload(),
            make_forecast_payload(),
        ),
        [nightly_run_time],
        0,
    )
    assert_same_rows(report, [(nightly_run_time, 2, 1, 1, 4)])
    assert column(warehouse.table(RAW_TABLE).read(), "fetch_id") == [0, 0, 2, 2, 3, 3]


def test_live_poll_sends_one_request_per_location_and_handles_failures(spark, tmp_path):
    payload = make_forecast_payload()
    request_log_path = tmp_path / "calls.txt"

    def fake_transport(url: str, timeout: float) -> tuple[int, str]:
        with request_log_path.open("a") as log:
            log.write(f"{timeout} {url}\n")
        if "latitude=2.0" in url:
            raise TimeoutError("no answer")
        return (503, "busy") if "latitude=3.0" in url else (200, payload)

    locations_df = create_df(
        spark,
        "location_id long, latitude double, longitude double",
        [(n, n, 0.0001) for n in (1, 2, 3)],
    )
    responses_df = feed.poll(
        locations_df,
        LiveService("https://forecasts.invalid/hourly", transport=fake_transport),
        START_TIME,
    )

    assert_same_rows(
        responses_df.select("location_id", "fetched_at", "http_status", "error_text"),
        [
            (1, START_TIME, 200, None),
            (2, START_TIME, None, "TimeoutError: no answer"),
            (3, START_TIME, 503, None),
        ],
    )
    assert_same_rows(
        feed.build_poll_report(locations_df, responses_df).drop("fetch_id"),
        [
            (1, "ok", 2, 48.26, 17.94),
            (2, "failed", 0, None, None),
            (3, "failed", 0, None, None),
        ],
    )
    (timeout, url), *other_requests = sorted(
        line.split() for line in request_log_path.read_text().splitlines()
    )
    assert (timeout, len(other_requests)) == ("30.0", 2)
    assert parse_qs(urlsplit(url).query) == {
        "latitude": ["1.0"],
        "longitude": ["0.0001"],
        "hourly": [
            "temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation,weather_code,surface_pressure"
        ],
        "timezone": ["UTC"],
        "forecast_days": ["1"],
    }


def test_http_get_returns_status_and_body_on_http_error():
    http_error = HTTPError(
        "https://forecasts.invalid",
        429,
        "Too Many Requests",
        {},
        io.BytesIO(b"slow down"),
    )
    with mock.patch.object(forecast_service, "urlopen", side_effect=http_error):
        assert forecast_service.http_get("https://forecasts.invalid", 30) == (
            429,
            "slow down",
        )
