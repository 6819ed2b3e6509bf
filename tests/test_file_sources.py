import gzip
import io
import json
import math
import random
import tracemalloc
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftwell.errors import EmptyBatchError, TableNotFoundError, BatchParseError
from driftwell.functions.csv_text import NULL_TOKENS
from driftwell.plans.bulk import load_folder
from driftwell.session import session_setting
from driftwell.sources import json_documents, json_files
from driftwell.sources.csv_files import write_csv_files
from driftwell.sources.folders import read_folder
from driftwell.sources.parquet_files import (
    read_parquet_tree,
    read_partitioned,
    write_partitioned,
)
from tests.support import assert_same_rows, create_df

load_csv_folder = partial(load_folder, file_format="csv")
load_json_folder = partial(load_folder, file_format="json")
read_csv_files = partial(read_folder, file_format="csv")


@pytest.fixture
def landing(tmp_path):
    def write_files(**files: str) -> str:
        (tmp_path / "landing").mkdir(exist_ok=True)
        for name, text in files.items():
            (tmp_path / "landing" / f"{name} [1] 100%.txt").write_bytes(text.encode())
        return str(tmp_path / "landing")

    return write_files


@pytest.fixture(params=["small_files", "large_files"])
def file_sizes(request):
    """Run a test twice: with default thresholds, and with every file treated as too large for one task."""
    if request.param == "large_files":
        request.getfixturevalue("thin_slices")


@pytest.mark.usefixtures("file_sizes")
def test_each_csv_file_is_parsed_with_its_own_header(warehouse, landing):
    path = landing(
        a="\ufeff\nid,price,seen,ok,blank\r\n1,2,2024-03-01,TRUE,NA\r\n,3\r\n",
        b='note,price,id\r\n"two\r\nlines, ""quoted""",2.5,2\r\n5" pipe,,3\r\n',
        c="note\nnote\n",
    )
    result = load_csv_folder(
        warehouse.table("t"), path, blank_types={"blank": "double", "id": "string"}
    )

    stored_df = warehouse.table("t").read()
    assert (result.rows_written, result.columns) == (
        5,
        ["id", "price", "seen", "ok", "blank", "note"],
    )
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "double",
        "string",
    ]
    assert_same_rows(
        stored_df.drop("blank"),
        [
            (1, 2.0, "2024-03-01", True, None),
            (None, 3.0, None, None, None),
            (2, 2.5, None, None, 'two\r\nlines, "quoted"'),
            (3, None, None, None, '5" pipe'),
            (None, None, None, None, "note"),
        ],
    )


@pytest.mark.parametrize("value", ["  ", "lone\rreturn"])
def test_csv_preserves_whitespace_lines_and_bare_carriage_returns(
    spark, landing, value
):
    assert_same_rows(
        read_csv_files(spark, landing(a=f"note\r\n\r\n{value}\n")), [(value,)]
    )


def test_csv_infers_timestamps_when_enabled(spark, landing):
    assert_same_rows(
        read_csv_files(spark, landing(a="t\n2024-03-01\n"), infer_times=True),
        [(datetime(2024, 3, 1),)],
    )


@pytest.mark.usefixtures("file_sizes")
@pytest.mark.parametrize(
    "marks", [',"\\ #x雨🌧\t\0', ',"\\ x\r\n'], ids=["one_line", "line_breaks"]
)
def test_csv_round_trip_across_splits(spark, tmp_path, marks):
    rng = random.Random(6)
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 6))) for _ in range(3_000)] + [
        "NA",
        None,
    ]
    rows = [
        (text, rng.choice([1e-7, 3.0, 0.1 + 0.2, math.nan, None]), text)
        for text in texts
    ]
    write_csv_files(
        create_df(spark, "a string, `b.x` double, c string", rows).coalesce(1),
        str(tmp_path / "out"),
        2_000,
    )

    expected = [
        [None if value in NULL_TOKENS or value != value else value for value in row]
        for row in rows
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        assert_same_rows(read_csv_files(spark, str(tmp_path / "out")), expected)


def test_schema_inference_scans_all_rows(spark, landing):
    path = landing(a="n,m\n" + "1,1\n" * 5_000 + "1.5,x\n")
    assert read_csv_files(spark, path).dtypes == [("n", "double"), ("m", "string")]


# The files in the next two tests are intentionally malformed.
@pytest.mark.usefixtures("file_sizes")
@pytest.mark.parametrize(
    "text",
    ["a,b\n1,2,3\n", 'a,b\n1,"open\n', 'a,b\n"x"y,1\n', "a,a\n1,2\n", 'a\n"x\ny",2\n'],
)
def test_malformed_csv_file_fails_batch(warehouse, landing, text):
    with pytest.raises(BatchParseError, match="bad"):
        load_csv_folder(warehouse.table("t"), landing(good="a,b\n1,2\n", bad=text))
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    "text", ['{"a":1}\n{"a":', '[{"a":1},', '[{"a":1},null]', '{"a":1} x', "5", "[1]"]
)
def test_malformed_json_file_fails_batch(warehouse, landing, text):
    with pytest.raises(BatchParseError, match="bad"):
        load_json_folder(warehouse.table("t"), landing(good='{"a":1}\n', bad=text))
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    ("load", "text"),
    [(load_csv_folder, "a,b\n"), (load_csv_folder, ""), (load_json_folder, "[]")],
)
def test_empty_batch_is_rejected(warehouse, landing, load, text):
    with pytest.raises(EmptyBatchError):
        load(warehouse.table("t"), landing(a=text))


def test_json_lines_and_arrays_load_as_one_batch(warehouse, landing):
    path = landing(
        a='{"z":1,"sent_at":"2024-03-10T02:30Z","code":"7","price":1,"memo":""}\n\n{"z":2,"memo":1.50}\n',
        b='\ufeff[\n  {"price": 2.5, "z": 3, "code": "NA", "tags": [1,"x"]},\n  {}\n]\n',
    )
    load_json_folder(warehouse.table("t"), path)

    stored_df = warehouse.table("t").read()
    assert stored_df.columns == ["z", "sent_at", "code", "price", "memo", "tags"]
    assert_same_rows(
        stored_df,
        [
            (1, datetime(2024, 3, 10, 2, 30), "7", 1.0, "", None),
            (2, None, None, None, "1.50", None),
            (3, None, "NA", 2.5, None, '[1,"x"]'),
            (None,) * 6,
        ],
    )


def test_read_folder_detects_format_and_layout_per_file(spark, tmp_path):
    files = {
        "1.csv": "n,note\n1,NA\n",
        "2.json": '{"n": [2, 3], "note": ["NA", null]}',
        "3.json": '{"note": {"a": "x", "b": "y"}, "n": {"b": 5.5}}',
        "4.json": '{\n  "n": 6,\n  "tags": [1]\n}',
        "5.jsonl": '{"tags": [2]}\n{"tags": [3]}\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "6.json.gz").write_bytes(gzip.compress(b'[{"n": 7}]'))
    df = read_folder(spark, str(tmp_path))
    assert df.dtypes == [("n", "double"), ("note", "string"), ("tags", "string")]
    untagged = [
        (1.0, None),
        (2.0, "NA"),
        (3.0, None),
        (None, "x"),
        (5.5, "y"),
        (7.0, None),
    ]
    tagged = [(6.0, None, "[1]"), (None, None, "[2]"), (None, None, "[3]")]
    assert_same_rows(df, [(*row, None) for row in untagged] + tagged)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("a.csv", "a\ncafé\n"),
        ("a.csv", 'a\n"ca\nfé"\n'),
        ("a.json", '[{"a":"é"}]'),
        ("a.json", "{}\n{}" + " " * 2**21 + '\n{"é":1}'),
    ],
    ids=["csv", "quoted_csv", "array", "lines"],
)
def test_non_utf8_file_fails_batch(spark, tmp_path, name, text):
    (tmp_path / name).write_bytes(text.encode("latin-1"))
    with pytest.raises(BatchParseError, match="UTF-8"):
        read_folder(spark, str(tmp_path))


@pytest.mark.parametrize("block", [1, 7, 1_000])
def test_json_array_splits_into_records_at_any_block_size(monkeypatch, block):
    monkeypatch.setattr(json_documents, "BLOCK_CHARACTERS", block)
    elements = [
        json.dumps({"n": -1.5e-7 * n, "text": '"],\\ é🌧' * n, "deep": [{"x": None}]})
        for n in range(40)
    ]
    stream = io.BytesIO(f"\ufeff [ {' ,\n'.join(elements)}] \n".encode())
    assert list(json_documents.split_json_document(stream)) == [
        ("record", element) for element in elements
    ]


@pytest.mark.parametrize("block", [1, 7, 1_000])
def test_columnar_json_splits_into_cells_at_any_block_size(monkeypatch, block):
    monkeypatch.setattr(json_documents, "BLOCK_CHARACTERS", block)
    cells = ["-12345.50e-10", "1" * 40, "true", r'"],\\ é"', '{"x": [1]}'] * 20
    stream = io.BytesIO(f'{{ "a" : [{" ,".join(cells)}] }}'.encode())
    expected = [
        ("cell", f'{row}\t"a":{cell}') for row, cell in [(0, "null"), *enumerate(cells)]
    ]
    assert list(json_documents.split_json_document(stream)) == expected


@pytest.mark.parametrize(
    "column", [["x" * 200] * 5_000, dict.fromkeys(range(5_000), "x" * 200)]
)
def test_columnar_json_is_parsed_with_bounded_memory(monkeypatch, column):
    monkeypatch.setattr(json_documents, "BLOCK_CHARACTERS", 1_000)
    content = json.dumps({"a": column, "b": column}).encode()
    tracemalloc.start()
    try:
        kinds = {
            kind for kind, _ in json_documents.split_json_document(io.BytesIO(content))
        }
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(content) / 10
    assert kinds == {"cell"}


def test_columnar_json_cells_are_grouped_by_file_and_row(spark, tmp_path):
    indexed_json = r'{"z": 0, "blank": {}, "m": {"é": "old", "b\t": "x\ty", "é": 1.50}, "z": {"c": 3, "é": 1}}'
    (tmp_path / "1.json").write_text(indexed_json)
    (tmp_path / "2.json").write_text(
        '{"z": [9], "m": [{"k": [1]}, null], "z": [4, null]}'
    )
    (tmp_path / "3.json.gz").write_bytes(gzip.compress(b'{"z": [5]}'))
    (tmp_path / "4.json").write_text('{"unused": []}')
    df = read_folder(spark, str(tmp_path))
    assert df.columns == ["z", "blank", "m"]
    assert_same_rows(
        df.select("z", "m"),
        [
            (1, "1.50"),
            (None, "x\ty"),
            (3, None),
            (4, '{"k":[1]}'),
            (None, None),
            (5, None),
        ],
    )


# These documents are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        '{"a":[1],"b":[]}',
        '{"a":[1,]}',
        '{"a":[1],}',
        '{"a":[01]}',
        '{"a":[NaN]}',
        '{"a":[1',
    ],
)
def test_malformed_columnar_json_yields_no_cells(text):
    assert list(json_documents.split_json_document(io.BytesIO(text.encode()))) == [
        ("broken", None)
    ]


def test_json_array_is_parsed_in_parallel_and_preserves_column_order(spark, landing):
    path = landing(a=json.dumps([{f"c{99 - n // 5}": n} for n in range(100)]))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert json_files._read_records(spark, path, "true").rdd.getNumPartitions() > 1
        assert read_folder(spark, path, "json").columns == [
            f"c{99 - n}" for n in range(20)
        ]


def write_parquet(path: Path, **columns: pa.Array) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_read_parquet_tree_merges_schemas(spark, tmp_path):
    write_parquet(
        tmp_path / "a.parquet", n=pa.array([1], pa.int16()), code=pa.array([7])
    )
    write_parquet(tmp_path / "b 1%.parquet", code=pa.array(["x"]), n=pa.array([2.5]))
    write_parquet(
        tmp_path / "deep" / "site=north" / "c.parquet",
        big=pa.array([2**63 - 1], pa.uint64()),
        at=pa.array([-1], pa.timestamp("ns")),
    )
    (tmp_path / "deep" / "notes.json").write_text("{}")

    df = read_parquet_tree(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<n:double,code:string,big:bigint,at:timestamp_ntz,site:string>"
    )
    assert_same_rows(
        df,
        [
            (1.0, "7", None, None, None),
            (2.5, "x", None, None, None),
            (
                None,
                None,
                2**63 - 1,
                datetime(1969, 12, 31, 23, 59, 59, 999_999),
                "north",
            ),
        ],
    )


def test_read_parquet_tree_raises_without_parquet_files(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        read_parquet_tree(spark, str(tmp_path))


def test_date_filter_prunes_other_partitions(spark, tmp_path):
    rows = [(1, date(2024, 3, 1)), (2, date(2024, 3, 2)), (3, None)]
    root = tmp_path / "days"
    write_partitioned(create_df(spark, "n int, day date", rows), str(root), "day")
    assert_same_rows(read_partitioned(spark, str(root)), rows)

    pruned_file = next(root.glob("day=2024-03-02/*.parquet"))
    assert pq.read_schema(pruned_file).names == ["n"]
    # Corrupt the file so the read fails unless its partition is pruned.
    pruned_file.write_text("not Parquet")
    assert_same_rows(
        read_partitioned(spark, str(root), "n int, day date").filter(
            "day = '2024-03-01'"
        ),
        rows[:1],
    )
