import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

from driftwell.functions import numbers, times
from driftwell.functions.syntax import literal
from tests import plain_uploads
from tests.support import evaluate_expression


def assert_expression_results(
    spark, expression: str, cases: dict, dtype: str = "string"
) -> None:
    results = zip(
        cases, evaluate_expression(spark, expression, cases, dtype), strict=True
    )
    assert [
        (value, result, cases[value])
        for value, result in results
        if result != cases[value]
    ] == []


def test_parse_time_normalizes_to_utc(spark):
    assert_expression_results(
        spark,
        times.parse_time("x"),
        {
            "2024-03-01": datetime(2024, 3, 1),
            "   2024-03-01   ": datetime(2024, 3, 1),
            "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
            "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
            "2024-03-01 05:00+00:00": datetime(2024, 3, 1, 5),
            " 2024-03-01T01:00:07+02:30 ": datetime(2024, 2, 29, 22, 30, 7),
            "2024-02-29T23:45-00:30": datetime(2024, 3, 1, 0, 15),
            "2024-03-01T05:00:00.9999999999Z": datetime(2024, 3, 1, 5, 0, 0, 999_999),
            "1500-01-01T00:00:00.5": datetime(1500, 1, 1, 0, 0, 0, 500_000),
        },
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        *(
            None,
            "",
            "2024",
            "14:45",
            "2024-3-1",
            "2024-02-30",
            "0000-01-01",
            "05/03/2024 14:00",
            "2024-03-01Z",
        ),
        *(
            "2024-03-01T05",
            "2024-03-01t05:00",
            "2024-03-01T24:00",
            "2024-03-01T23:59:60",
            "2024-03-01T05:00:00.",
        ),
        *(
            "2024-03-01T05:00+0200",
            "2024-03-01T05:00+02:60",
            "2024-03-01T05:00\n",
            "\t2024-03-01",
            "٢٠٢٤-03-01",
        ),
    ]
    assert_expression_results(
        spark, times.parse_time("x"), dict.fromkeys(invalid_inputs)
    )


def test_fuzzed_timestamps_match_reference_parser(spark):
    rng = random.Random(0)
    tokens = [*"0123456789-+:.TZ \t", "  ", "+1", "-01", "UTC", "+01:0", "é"]
    fuzzed_inputs = set()
    for _ in range(60_000):
        text = rng.choice(["2024-03-01T05:00", "2024-03-01T04:35:01.250000+00:00"])
        for token in rng.choices(tokens, k=rng.randint(1, 3)):
            offset = rng.randrange(len(text) - len(token) + 1)
            text = text[:offset] + token + text[offset + len(token) :]
        fuzzed_inputs.add(text)
    expected = {text: plain_uploads.parse_time(text) for text in fuzzed_inputs}
    assert_expression_results(spark, times.parse_time("x"), expected)
    assert_expression_results(
        spark,
        times.is_time("x"),
        {text: ts is not None for text, ts in expected.items()},
    )


def test_time_arithmetic_rounds_down_before_epoch(spark):
    ts = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    assert evaluate_expression(
        spark, times.from_epoch_nanos("x"), [-1, -1000, None], "long"
    ) == [ts, ts, None]
    assert evaluate_expression(
        spark, times.epoch_millis("x"), [ts], "timestamp_ntz"
    ) == [-1]
    assert evaluate_expression(
        spark, times.floor_to_hour("x"), [ts], "timestamp_ntz"
    ) == [datetime(1969, 12, 31, 23)]


def test_format_iso_timestamp_always_includes_microseconds(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 1, 1, 0, 0, 1, 250)]
    cases = {ts: ts.isoformat(timespec="microseconds") for ts in timestamps}
    assert_expression_results(
        spark, times.format_iso_timestamp("x"), cases, "timestamp_ntz"
    )


def test_timezone_aware_datetime_is_converted_to_utc():
    assert (
        times.timestamp_millis(
            datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
        )
        == 0
    )
    assert abs(times.utc_clock() - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        seconds=5
    )


def test_parse_double(spark):
    cases = {" +61 ": 61.0, "5.": 5.0, ".5": 0.5, "4.2e0": 4.2, "1E-400": 0.0}
    invalid_inputs = [
        None,
        "",
        ".",
        "n/a",
        "NaN",
        "inf",
        "7d",
        "3,5",
        "0x10",
        "1e",
        "1e400",
        "1\n",
    ]
    assert_expression_results(
        spark, numbers.parse_double("x"), cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_long_rounds_half_away_from_zero(spark):
    cases = {
        "61.0": 61,
        " 61.5": 62,
        "-0.5": -1,
        "2.5": 3,
        "0.49999999999999999999": 0,
        "6.15e1": 62,
        "5.": 5,
    }
    edge_cases = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775807.5": None,
        "1e-999999999": 0,
        "0e99": 0,
    }
    assert_expression_results(
        spark,
        numbers.parse_long("x"),
        cases | edge_cases | {"1" * 20: None, "7d": None},
    )


def test_format_decimal_uses_shortest_fixed_point_form(spark):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-180, 180), rng.randint(0, 15)) / 10 ** rng.randint(0, 6)
        for _ in range(2000)
    ]
    cases = {
        value: format(Decimal(repr(value + 0.0)), "f")
        for value in [-0.0, 51.0, 0.0001, 12345678.0, *values]
    }
    assert_expression_results(spark, numbers.format_decimal("x"), cases, "double")


def test_format_with_unit_uses_one_decimal_and_no_thousands_separator(spark):
    assert_expression_results(
        spark,
        numbers.format_with_unit("x", "mm"),
        {12345678.26: "12345678.3 mm", None: None},
        "double",
    )


def test_literal_round_trips_special_characters(spark):
    text = 'it\'s \\ \\n \\u0041 \\% ${env:HOME} "quoted"\n'
    assert evaluate_expression(spark, literal(text), [""]) == [text]
