import random

import pytest

from driftwell.plans import upload_insights
from driftwell.plans.upload_insights import (
    profile_uploads,
    suggest_renames,
    score_upload_anomalies,
)
from tests.support import assert_same_rows, make_upload, create_uploads_df


def readings(
    number: int,
    rows: int = 20,
    header: str = "device,celsius,note",
    shift: float = 0,
    note: str = "fine",
):
    rng = random.Random(number)
    column_count = header.count(",") + 1
    records = (
        [
            f"lab-{rng.randint(10, 99)}",
            f"{rng.gauss(20, 3) + shift:.1f}",
            note,
            str(rng.randint(900, 999)),
        ]
        for _ in range(rows + number % 5)
    )
    return make_upload(
        number,
        "f.csv",
        "\n".join([header, *(",".join(record[:column_count]) for record in records)]),
    )


def test_only_anomalous_uploads_are_flagged(spark):
    anomalous_uploads = [
        readings(100, rows=3_000),
        readings(101, shift=48),
        readings(102, note=""),
        readings(103, note="x" * 200),
        make_upload(104, "f.json", "[{"),
    ]
    new_table_upload = {**readings(105, rows=3_000), "target_table": "new_table"}
    scored_df = score_upload_anomalies(
        profile_uploads(
            create_uploads_df(
                spark, *map(readings, range(40)), *anomalous_uploads, new_table_upload
            )
        )
    )

    assert scored_df.count() == 46
    assert_same_rows(
        scored_df.filter("is_unusual IS NULL").select("upload_id"), [(105,)]
    )
    assert_same_rows(
        scored_df.filter("is_unusual").select("upload_id", "measure", "column_name"),
        [
            (100, "row_count", None),
            (101, "mean_value", "celsius"),
            (102, "null_share", "note"),
            (103, "mean_length", "note"),
            (104, None, None),
        ],
    )


def test_renames_are_distinguished_from_new_columns(spark):
    drifted_uploads = [
        readings(20, header="device,deg_celsius,note"),
        readings(21, header="DeviceId,celsius,note"),
        readings(22, header="device,celsius,note,celsius_raw"),
        readings(23, header="device,altitude,note", shift=900),
    ]
    suggestions_df = suggest_renames(
        profile_uploads(
            create_uploads_df(spark, *map(readings, range(10)), *drifted_uploads)
        )
    )
    assert_same_rows(
        suggestions_df.select("old_column", "new_column", "first_upload_id"),
        [("celsius", "deg_celsius", 20), ("device", "DeviceId", 21)],
    )


@pytest.mark.parametrize(
    "block", [None, 1, 2], ids=["one_block", "blocks_of_1", "blocks_of_2"]
)
def test_rename_is_detected_across_nonconsecutive_uploads(spark, monkeypatch, block):
    if block:
        monkeypatch.setattr(upload_insights, "COLUMNS_PER_BLOCK", block)
    headers = [
        *["device,celsius,note"] * 5,
        "device,celsius,note,pressure",
        "device,celsius,note,air_pressure",
        *["device,celsius,note"] * 5,
        "device,celsius,note,pressure_hpa",
    ]
    uploads_df = create_uploads_df(
        spark,
        *(
            readings(upload_id, header=header)
            for upload_id, header in enumerate(headers)
        ),
    )
    suggestions_df = suggest_renames(profile_uploads(uploads_df))
    assert_same_rows(
        suggestions_df.select("old_column", "new_column", "upload_count"),
        [("pressure", "air_pressure", 1), ("pressure", "pressure_hpa", 1)],
    )


def test_no_rename_when_new_column_first_appears_with_old_column(spark):
    new_column_uploads = [
        readings(upload_id, header="device,celsius2,note")
        for upload_id in range(11, 30)
    ]
    uploads_df = create_uploads_df(
        spark,
        *map(readings, range(10)),
        readings(10, header="device,celsius,note,celsius2"),
        *new_column_uploads,
    )
    assert suggest_renames(profile_uploads(uploads_df)).isEmpty()


def test_no_rename_when_columns_coexist_in_later_uploads(spark):
    uploads_with_both_columns = [
        readings(upload_id, header="device,celsius,note,celsius2")
        for upload_id in range(11, 16)
    ]
    uploads_df = create_uploads_df(
        spark,
        *map(readings, range(10)),
        readings(10, header="device,celsius2,note"),
        *uploads_with_both_columns,
    )
    assert suggest_renames(profile_uploads(uploads_df)).isEmpty()
