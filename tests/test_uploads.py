"""Tests for upload parsing and loading against a plain Python reference that processes one file at a time."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from driftwell.errors import SnapshotNotFoundError
from driftwell.functions.times import timestamp_millis
from driftwell.operators import evolution
from driftwell.plans import ingest
from driftwell.queries import uploads as queries
from driftwell.sources.dataset import dataset_path, read_dataset
from driftwell.sources.uploads import parse_uploads
from driftwell.tables.history import table_as_of_snapshot
from driftwell.tables.maintenance import run_maintenance
from driftwell.tables.versions import LOAD_COLUMN, BatchId
from tests import plain_uploads
from tests.support import (
    START_TIME,
    assert_same_rows,
    column,
    stopping_before_commit,
    make_upload,
    create_uploads_df,
)

# Synthetic file contents covering edge cases and deliberately malformed input.
EDGE_CASE_CSV = [
    "",
    "\n\r\n",
    "a,b",
    "\ufeffa,b\r\n1,2\r\n\r\n3\r\n",
    'a,b\n"x,""y""\r\nz", back\\slash \n',
    'a,b\n5" pipe,"NA"\n',
    'a\n""\n \nlone\rreturn\n',
    'a,b\n1,"open\n',
    'a,b\n"closed"text,2\n',
    "a,a\n1,2\n",
    "a,\n1,2\n",
    "a,A\n1,2\n",
    "a,b\n1,2,\n",
    "a,b,c,d\n +7 ,5.,TRUE,7d\n-9223372036854775808,.5e3,false,y\n",
    "a,b\n9223372036854775808,#N/A\n",
    "dotted.name,with space,größe,`tick`,${env:HOME},it's\n1,2,3,4,5,6\n",
]
EDGE_CASE_JSON = [
    *(
        "",
        "null",
        "3",
        '"text"',
        "[]",
        "{}",
        "[{}]",
        "[1]",
        "[null]",
        '{"a":[]}',
        '{"a":{}}',
        '{"a":1}',
    ),
    *(
        '{"a":[1],"b":{"0":1}}',
        '{"a":[1],"b":[1,2]}',
        '{"a":null}',
        '[{"a":1}] x',
        '[{"a":1}],"b":2',
        '[{"a":1},]',
    ),
    *(
        '[{"a":NaN}]',
        "[{'a':1}]",
        '[{"a":01}]',
        '[{"a":1.}]',
        '[{"a":-}]',
        "[{1:2}]",
        '[{"a":"raw\nbreak"}]',
    ),
    '{"a":1}\n{"a":2}\n',
    '\ufeff [ {"b" : 1.50, "a":"1", "b":2e3} , {"c":[1.0, {"z":"~x~", "y":null, "~":"\\"~"}], "a":""} ]\n',
    '[{"a":"~","b":"5~","c":"true","d":true,"e":"{not nested}","f":"\\u00e9\\ud83c\\udf27\\\\"}]',
    '[{"a":["🌧é",{"🌧":"\\\\uD83C \\"\\n"}]}]',
    '[{"a":12345678901234567890,"b":-0,"c":1E400,"":null}]',
    '[{"seen_at":"2024-03-10T02:30+01:00","Date":"2024-02-30","timestamp_ms":5,"at":"2024-01-01"}]',
    '{"a":[1,null],"b":["x",[2]],"a":[3,4]}',
    '{"a":{"1":1,"01":2,"1":3},"b":{"x":true,"01":"NA"}}',
]


def generate_random_uploads(count: int) -> list[dict]:
    """Generate small uploads with frequent schema conflicts, corrupting some by replacing or deleting a character."""
    rng = random.Random(5)
    value_pools = [
        [1, -20],
        [1.5, 2],
        [True],
        ["x", "a,b", 'say "hi"'],
        ["2024-03-01 10:00"],
        [None],
        [[1], {"k": "v"}],
    ]
    uploads = []
    for index in range(count):
        column_names = rng.sample(
            ["a", "A", "b", "c", "d_at", "e", "f", "g"], rng.randint(1, 3)
        )
        columns = {
            name: rng.choices([*rng.choice(value_pools), None], k=3)
            for name in column_names
        }
        quoted_rows = [
            ['"' + str(cell).replace('"', '""') + '"' for cell in row]
            for row in zip(*columns.values())
        ]
        labelled_columns = {
            name: dict(enumerate(values, rng.randint(8, 9)))
            for name, values in columns.items()
        }
        file_name, content = rng.choice(
            [
                ("f.csv", "\n".join(map(",".join, [column_names, *quoted_rows]))),
                ("f.json", json.dumps(columns)),
                (
                    "f.json",
                    json.dumps(
                        [
                            dict(zip(column_names, row))
                            for row in zip(*columns.values())
                        ],
                        indent=1,
                    ),
                ),
                ("f.json", json.dumps(labelled_columns)),
            ]
        )
        if rng.random() < 0.4:
            offset = rng.randrange(len(content))
            content = (
                content[:offset]
                + rng.choice(['"', ",", "\n", "]", "}", "\\", "1", " ", ""])
                + content[offset + 1 :]
            )
        uploads.append(
            make_upload(1000 + index, file_name, content, target_table=f"t{index % 5}")
        )
    return uploads


@pytest.fixture(scope="module")
def sent(medium_lake) -> list[dict]:
    edge_cases = [("f.csv", content) for content in EDGE_CASE_CSV] + [
        ("f.json", content) for content in EDGE_CASE_JSON
    ]
    edge_case_uploads = [
        make_upload(i, *file, target_table=f"../odd {i % 4}")
        for i, file in enumerate(edge_cases)
    ]
    lake_uploads = pq.read_table(dataset_path(medium_lake, "uploads")).to_pylist()
    return [
        *lake_uploads,
        *(
            {**row, "upload_id": -1 - row["upload_id"]}
            for row in edge_case_uploads + generate_random_uploads(600)
        ),
    ]


@pytest.fixture(scope="module")
def lake(spark, sent, tmp_path_factory) -> str:
    lake_dir = str(tmp_path_factory.mktemp("uploads"))
    create_uploads_df(spark, *sent).write.parquet(dataset_path(lake_dir, "uploads"))
    return lake_dir


@pytest.fixture(scope="module")
def files(sent) -> list[plain_uploads.ParsedFile]:
    return [plain_uploads.parse(row) for row in sent]


@pytest.fixture(scope="module")
def outcome(sent) -> plain_uploads.IngestResult:
    return plain_uploads.load(sent)


def iter_cells(files, *layouts):
    for file in files:
        for position, (name, values) in enumerate(
            file.columns.items() if file.layout in layouts else [], 1
        ):
            for label, value in zip(file.labels, values):
                yield (file.upload_id, label, position, name), value


def test_validation_matches_reference(spark, lake, files):
    expected = []
    for file in files:
        shape = (file.layout, len(file.labels) or None, len(file.columns) or None)
        expected.append((file.upload_id, file.file_format, file.status, *shape))
    assert_same_rows(queries.validate_uploads(spark, lake), expected)


def test_csv_cells_match_reference(spark, lake, files):
    assert_same_rows(
        queries.parse_csv_uploads(spark, lake),
        [(*key, text) for key, text in iter_cells(files, "csv")],
    )


def test_json_record_cells_match_reference(spark, lake, files):
    expected = [
        key + plain_uploads.parse_json_cell(value)
        for key, value in iter_cells(files, "records")
    ]
    assert_same_rows(queries.parse_json_records(spark, lake), expected)


def test_json_column_cells_match_reference(spark, lake, files):
    expected = [
        key + plain_uploads.parse_json_cell(value)
        for key, value in iter_cells(files, "arrays", "labels")
    ]
    assert_same_rows(queries.parse_json_columns(spark, lake), expected)


def test_inferred_schemas_match_reference(spark, lake, files):
    expected = [
        (file.upload_id, position, name, data_type, file.columns[name].count(None))
        for file in files
        for position, (name, data_type) in enumerate(file.types().items(), 1)
    ]
    assert_same_rows(queries.infer_upload_schemas(spark, lake), expected)


@pytest.mark.parametrize("shapes_per_pass", [evolution.SHAPES_PER_PASS, 3])
def test_drift_report_matches_reference(
    spark, lake, outcome, monkeypatch, shapes_per_pass
):
    monkeypatch.setattr(evolution, "SHAPES_PER_PASS", shapes_per_pass)
    assert_same_rows(queries.schema_drift_report(spark, lake), outcome.drift)


def test_evolved_schemas_match_reference(spark, lake, outcome):
    expected = []
    for table, schema in outcome.schemas.items():
        for position, (name, (data_type, added_by)) in enumerate(schema.items(), 1):
            null_count = sum(row.get(name) is None for _, row in outcome.rows[table])
            expected.append(
                (
                    table,
                    position,
                    name,
                    data_type,
                    added_by,
                    len(outcome.rows[table]) - null_count,
                    null_count,
                )
            )
    assert_same_rows(queries.evolve_table_schemas(spark, lake), expected)


def test_load_writes_all_tables_with_history_and_receipts(
    spark, warehouse, lake, outcome
):
    receipts_df = ingest.load_uploads(warehouse, read_dataset(spark, lake, "uploads"))

    assert_same_rows(receipts_df.select(*ingest.RECEIPT_COLUMNS), outcome.receipts)
    assert_same_rows(
        warehouse.table(ingest.RECEIPTS_TABLE).read().select(*ingest.RECEIPT_COLUMNS),
        outcome.receipts,
    )
    expected_rejects = [
        (upload_id, status)
        for upload_id, _, status, *_ in outcome.receipts
        if status != "loaded"
    ]
    assert_same_rows(
        warehouse.table(ingest.REJECTS_TABLE).read().select("upload_id", "status"),
        expected_rejects,
    )
    assert {table.name for table in warehouse.tables()} == {
        *outcome.rows,
        ingest.RECEIPTS_TABLE,
        ingest.REJECTS_TABLE,
    }
    for table_name, rows in outcome.rows.items():
        table, column_names = warehouse.table(table_name), list(
            outcome.schemas[table_name]
        )
        stored_df = table.read(with_load=True)
        assert stored_df.columns == [*column_names, LOAD_COLUMN]
        assert_same_rows(
            stored_df,
            [(*map(row.get, column_names), upload_id) for upload_id, row in rows],
        )
        assert column(table.history(), "snapshot_id") == sorted(
            {upload_id for upload_id, _ in rows}
        )


def test_default_table_matches_reference(spark, lake, outcome):
    expected = [
        (upload_id, *map(row.get, queries.EVENT_COLUMNS))
        for upload_id, row in outcome.rows["raw.events"]
    ]
    assert_same_rows(queries.read_evolved_table(spark, lake), expected)


def test_default_table_returns_null_for_columns_of_unexpected_type(spark, tmp_path):
    uploads_df = create_uploads_df(
        spark,
        make_upload(1, "a.csv", "event_id,amount,Currency,user_id\n7,12,EUR,u1\n"),
    )
    uploads_df.write.parquet(dataset_path(str(tmp_path), "uploads"))
    assert_same_rows(
        queries.read_evolved_table(spark, str(tmp_path)),
        [(1, None, "u1", None, 12.0, None, None, None)],
    )


def test_rejected_upload_does_not_add_columns(spark, warehouse):
    contents = ["id\n1\n", "id,note\nx,5\n", "id,note\n2,text\n", "ID,more\n3,4\n"]
    receipts_df = ingest.load_uploads(
        warehouse,
        create_uploads_df(
            spark,
            *(make_upload(i, "f.csv", content) for i, content in enumerate(contents)),
        ),
    )
    assert [row.status for row in receipts_df.orderBy("upload_id").collect()] == [
        "loaded",
        "conflict",
    ] * 2
    assert warehouse.table("raw.events").version().columns == {
        "id": "long",
        "note": "string",
    }


@pytest.mark.parametrize("batch", [None, BatchId("stream", 0)], ids=["batch", "stream"])
def test_adversarial_uploads_do_not_affect_other_uploads(spark, warehouse, batch):
    # Synthetic adversarial files. The first two headers differ only in the micro sign versus the Greek mu.
    uploads_df = create_uploads_df(
        spark,
        make_upload(0, "f.csv", "pm_\u00b5g\n1\n"),
        make_upload(1, "f.csv", "pm_\u03bcg\n2\n"),
        make_upload(2, "f.csv", "_snapshot_id,straße,strasse\nx,1,2\n"),
        make_upload(
            3,
            "f.csv",
            "status\n5\n",
            target_namespace="audit",
            target_table="upload_receipts",
        ),
        make_upload(
            4,
            "f.csv",
            "status\n5\n",
            target_namespace=ingest.RECEIPTS_TABLE,
            target_table="",
        ),
        make_upload(5, "f.json", '[{"a":1}],"end of document":null}} garbage'),
    )
    ingest.load_uploads(warehouse, uploads_df, batch=batch)
    statuses = ["loaded", "conflict", "loaded", "loaded", "loaded", "unparsable"]
    assert_same_rows(
        warehouse.table(ingest.RECEIPTS_TABLE).read().select("upload_id", "status"),
        enumerate(statuses),
    )
    assert_same_rows(
        warehouse.table("events").read(), [(1, None, None, None), (None, "x", 1, 2)]
    )
    assert_same_rows(warehouse.table("audit.upload_receipts").read(), [(5,)])


def test_snapshots_are_ordered_by_arrival_not_upload_id(spark, warehouse):
    first_batch_df = create_uploads_df(
        spark,
        make_upload(9, "f.csv", "n\n1\n", received_at=START_TIME),
        make_upload(
            1,
            "f.csv",
            "n,note\n2,x\n",
            received_at=START_TIME + timedelta(microseconds=1),
        ),
        make_upload(7, "f.csv", "n\n3\n", received_at=START_TIME + timedelta(days=1)),
    )
    ingest.load_uploads(warehouse, first_batch_df)
    ingest.load_uploads(
        warehouse,
        create_uploads_df(
            spark, make_upload(0, "late.csv", "n\n4\n", received_at=START_TIME)
        ),
    )
    table = warehouse.table("events")
    assert table_as_of_snapshot(table, 9).collect() == [(1,)]
    assert_same_rows(table_as_of_snapshot(table, 1), [(1, None), (2, "x")])

    run_maintenance(warehouse, START_TIME + timedelta(days=8))
    assert [
        column(table_as_of_snapshot(table, snapshot_id), "n") for snapshot_id in (7, 0)
    ] == [[1, 2, 3], [1, 2, 3, 4]]
    with pytest.raises(SnapshotNotFoundError):
        table_as_of_snapshot(table, 1)


def test_rerun_after_interrupted_load_is_idempotent(spark, warehouse):
    contents = ["n\n1", "n\nx", "n,m\n2,3", "n,m\n4,5"]
    uploads_df = create_uploads_df(
        spark, *(make_upload(i, "f.csv", content) for i, content in enumerate(contents))
    )
    with stopping_before_commit(ingest.RECEIPTS_TABLE):
        ingest.load_uploads(warehouse, uploads_df)
    for _ in range(2):
        ingest.load_uploads(warehouse, uploads_df)
    receipts_df = (
        warehouse.table(ingest.RECEIPTS_TABLE)
        .read()
        .select("upload_id", "rows_written", "has_drift")
    )
    assert_same_rows(
        receipts_df, [(0, 1, None), (1, 0, True), (2, 1, True), (3, 1, False)]
    )
    assert column(warehouse.table("events").read(), "n") == [1, 2, 4]
    assert column(warehouse.table("events").history(), "snapshot_id") == [0, 2, 3]
    assert column(warehouse.table(ingest.REJECTS_TABLE).read(), "upload_id") == [1]


def test_time_travel_matches_sequential_loads(spark, lake, outcome):
    received_at_by_id = dict(
        read_dataset(spark, lake, "uploads")
        .select("upload_id", "received_at")
        .collect()
    )
    cutoff = sorted(received_at_by_id.values())[len(received_at_by_id) // 2]
    expected = []
    for table_name, rows in outcome.rows.items():
        snapshot_ids = list(dict.fromkeys(upload_id for upload_id, _ in rows))
        for sequence_number, snapshot_id in enumerate(snapshot_ids, 1):
            loaded_ids = set(snapshot_ids[:sequence_number])
            snapshot_rows = [row for upload_id, row in rows if upload_id in loaded_ids]
            non_null_count = sum(
                value is not None for row in snapshot_rows for value in row.values()
            )
            column_names = ",".join(
                name
                for name, (_, added_by) in outcome.schemas[table_name].items()
                if added_by in loaded_ids
            )
            if timestamp_millis(received_at_by_id[snapshot_id]) >= timestamp_millis(
                cutoff
            ) or sequence_number == len(snapshot_ids):
                expected.append(
                    (
                        table_name,
                        sequence_number,
                        snapshot_id,
                        snapshot_id,
                        timestamp_millis(received_at_by_id[snapshot_id]),
                        len(snapshot_rows),
                        non_null_count,
                        column_names,
                    )
                )
    assert_same_rows(
        queries.upload_time_travel(spark, lake, cutoff + timedelta(days=7)), expected
    )


def test_preserves_arbitrary_column_names(spark, warehouse):
    column_names = [
        "",
        "0",
        "a.b",
        "`tick`",
        "it's",
        "${env:HOME}",
        "upload_id",
        "texts",
        "größe 🌧",
        "a,b;{c}=\n",
    ]
    ingest.load_uploads(
        warehouse,
        create_uploads_df(
            spark,
            make_upload(
                1, "f.json", json.dumps([{name: name for name in column_names}])
            ),
        ),
    )
    stored_df = warehouse.table("raw.events").read()
    assert stored_df.columns == column_names
    assert_same_rows(stored_df, [column_names])


def test_reports_reason_for_each_rejected_upload(spark):
    # The first file creates the table; the rest are deliberately invalid.
    cases = [
        ("f.csv", "id,price\n1,2.5\n", None, None),
        ("f.csv", "", "no_header", None),
        ("f.csv", 'id\n"1', "bad_quoting", None),
        ("f.csv", "id,id\n1,2", "bad_header", None),
        ("f.csv", "id\n1,2", "long_record", None),
        ("f.csv", "id\n", "no_data", None),
        ("f.json", "[{", "bad_json", None),
        ("f.json", "[1]", "not_a_table", None),
        ("f.json", '{"a":[1],"b":[]}', "ragged_arrays", None),
        ("f.csv", "ID,note,price\n1,x,free", "misfit_columns", "ID,price"),
        ("f.csv", "note,Note\nx,y", "clashing_names", None),
    ]
    uploads_df = create_uploads_df(
        spark,
        *(make_upload(upload_id, *case[:2]) for upload_id, case in enumerate(cases)),
    )
    rejects_df = ingest.build_reject_report(ingest.dry_run_uploads(uploads_df)).select(
        "upload_id", "reason", "misfit_columns"
    )
    assert_same_rows(
        rejects_df,
        [(upload_id, *case[2:]) for upload_id, case in enumerate(cases) if upload_id],
    )


def test_parses_all_rows_of_large_files(spark):
    row_count = 100_000
    contents = {
        "f.csv": "a,b\n" + '1,"x""\ny"\n' * row_count,
        "records.json": json.dumps([{"a": 1, "b": 'x"'}] * row_count),
        "labels.json": json.dumps(
            {"a": dict.fromkeys(range(row_count), 1), "b": {"0": '\\"' * row_count}}
        ),
    }
    parsed_df = parse_uploads(
        create_uploads_df(
            spark, *(make_upload(i, *file) for i, file in enumerate(contents.items()))
        )
    )
    assert column(parsed_df, "row_count") == [row_count] * 3


def test_loads_files_into_existing_table(warehouse, tmp_path):
    (tmp_path / "first.csv").write_text("id,price\n1,2.5\n")
    (tmp_path / "second file.json").write_text('[{"price": 3, "id": 2, "unit": "kg"}]')
    (tmp_path / "binary.csv").write_bytes(b"id\n\xff\n")
    (tmp_path / "nothing.csv").write_bytes(b"")
    ingest.load_files(warehouse, [str(tmp_path / "first.csv")], "shop", "prices")
    second_batch_paths = [
        str(tmp_path / name)
        for name in ("second file.json", "binary.csv", "nothing.csv")
    ]
    receipts_df = ingest.load_files(warehouse, second_batch_paths, "shop", "prices")

    assert_same_rows(
        receipts_df.selectExpr(
            "file_name", "status", "array_join(drift.change_kind, ' ')"
        ),
        [
            ("second file.json", "loaded", "new retyped"),
            ("binary.csv", "unparsable", None),
            ("nothing.csv", "unparsable", None),
        ],
    )
    assert_same_rows(
        warehouse.table("shop.prices").read(), [(1, 2.5, None), (2, 3.0, "kg")]
    )


@pytest.mark.usefixtures("thin_slices")
def test_many_duplicate_uploads_are_numbered_sequentially(spark):
    identical_uploads = [
        make_upload(upload_id, "f.csv", "é\n1\n") for upload_id in range(40)
    ]
    duplicates_df = ingest.find_duplicate_uploads(
        create_uploads_df(
            spark,
            *identical_uploads,
            make_upload(40, "f.csv", "é\n1\n", target_table="other"),
        )
    )
    assert_same_rows(
        duplicates_df,
        [(upload_id, "raw.events", 0, upload_id + 1, 5) for upload_id in range(1, 40)],
    )
