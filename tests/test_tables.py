from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from driftwell.errors import (
    CommitFailedError,
    SchemaConflictError,
    SnapshotNotFoundError,
    TableNotFoundError,
)
from driftwell.operators.latest import keep_latest
from driftwell.operators.schemas import SchemaDrift
from driftwell.queries import history as history_queries
from driftwell.tables import maintenance
from driftwell.tables.history import table_as_of_snapshot, table_as_of_time
from driftwell.tables.maintenance import compact, expire_loads, run_maintenance
from driftwell.tables.merge import merge_day_partitions
from driftwell.tables.table import Table
from driftwell.tables.versions import BatchId
from driftwell.tables.warehouse import Warehouse
from tests.support import (
    START_TIME,
    assert_same_rows,
    column,
    create_df,
    get_physical_plan,
    stopping_before_commit,
)


def day(offset: int) -> datetime:
    return START_TIME + timedelta(days=offset)


def append_daily_rows(table: Table, days: int) -> list[int]:
    """Append one row per day, with id n on day n, and return the snapshot IDs."""
    return [
        table.append(table.spark.range(n, n + 1, 1, 1), clock=day(n)).snapshot_id
        for n in range(days)
    ]


def test_append_creates_table_and_evolves_schema(spark, warehouse):
    table = warehouse.table("shop.orders")
    first_receipt = table.append(
        create_df(spark, "id long, price double", [(1, 2.5), (1, 2.5)])
    )
    first_files = table.read().inputFiles()
    empty_receipt = table.append(create_df(spark, "id long, price double", []))
    drift_receipt = table.append(create_df(spark, "unit string, id int", [("kg", 2)]))

    assert [
        receipt.rows_written
        for receipt in (first_receipt, empty_receipt, drift_receipt)
    ] == [2, 0, 1]
    assert (first_receipt.drift, empty_receipt.drift.has_drift) == (None, False)
    assert (drift_receipt.columns, drift_receipt.drift) == (
        ["unit", "id"],
        SchemaDrift(["unit"], ["price"], {"id": ("long", "int")}),
    )
    reopened_table = Warehouse(spark, warehouse.root).table("shop.orders")
    assert_same_rows(
        reopened_table.read(), [(1, 2.5, None), (1, 2.5, None), (2, None, "kg")]
    )
    assert set(first_files) < set(reopened_table.read().inputFiles())
    assert column(table.history(), "snapshot_id") == sorted(
        receipt.snapshot_id for receipt in (first_receipt, empty_receipt, drift_receipt)
    )


def test_rejected_and_interrupted_appends_leave_table_unchanged(spark, warehouse):
    table = warehouse.table("events")
    append_daily_rows(table, 1)
    version_before = table.version()
    with pytest.raises(SchemaConflictError):
        table.append(create_df(spark, "extra int, id double", [(1, 1.7)]))
    with stopping_before_commit("raw.events"):
        table.append(create_df(spark, "extra int, id long", [(1, 1)]))
    assert table.version() == version_before
    assert_same_rows(table.read(), [(0,)])


def test_task_retry_does_not_duplicate_rows_or_inflate_row_count(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    table = warehouse.table("events")
    receipt = table.append(
        spark.range(0, 50_000, 1, 2).mapInArrow(fail_once, "id long")
    )
    assert (
        receipt.rows_written
        == table.read().count()
        == table.read().distinct().count()
        == 50_000
    )


def test_append_is_idempotent_per_stream_and_batch_id(spark, warehouse):
    table = warehouse.table("events")
    batch_ids = [BatchId("a", 0), BatchId("a", 0), BatchId("b", 0), BatchId("a", 1)]
    assert [
        table.append(spark.range(1), batch=batch_id).rows_written
        for batch_id in batch_ids
    ] == [1, 0, 1, 1]
    assert table.read().count() == table.history().count() == 3


def test_warehouse_lists_namespaces_and_tables(spark, warehouse):
    for _ in range(2):
        warehouse.create_namespace("empty")
    for name in ("a.x", "a.y.z", "b./../up"):
        warehouse.table(name).append(spark.range(1))
    assert warehouse.namespaces() == ["a", "b", "empty"]
    assert [table.name for table in warehouse.tables()] == ["a.x", "a.y.z", "b./../up"]
    assert warehouse.tables("empty") == warehouse.tables("absent") == []


def test_long_table_and_namespace_names_are_supported(spark, warehouse):
    warehouse.table("雨" * 300).append(spark.range(3))
    assert warehouse.table("雨" * 300).read().count() == 3
    warehouse.table(f"{'雪' * 300}.short").append(spark.range(2))
    row_counts = {table.name: table.read().count() for table in warehouse.tables()}
    assert row_counts == {f"raw.{'雨' * 300}": 3, f"{'雪' * 300}.short": 2}


def test_tables_are_registered_in_the_catalog(spark, warehouse):
    table = warehouse.table("registered.numbers")
    warehouse.table("registered.nothing").append(spark.range(0))
    for days in (1, 2):
        append_daily_rows(table, days)
        warehouse.register()
    assert {
        entry.name
        for entry in spark.catalog.listTables("registered")
        if entry.namespace
    } == {"numbers", "nothing"}
    assert [
        column(spark.table(name), "id")
        for name in ("registered.numbers", "registered_numbers")
    ] == [[0, 0, 1]] * 2
    assert spark.table("registered.nothing").collect() == []
    assert table.read().count() == 3


def test_concurrent_commits_do_not_lose_updates(warehouse):
    def commit_columns(writer_id: int) -> list[str]:
        committed = []
        for name in (f"c{writer_id}_{i}" for i in range(25)):
            with suppress(CommitFailedError):
                warehouse.table("busy").commit(
                    lambda latest: replace(
                        latest, columns=latest.columns | {name: "long"}
                    )
                )
                committed.append(name)
        return committed

    with ThreadPoolExecutor(4) as pool:
        committed = [
            name for names in pool.map(commit_columns, range(4)) for name in names
        ]
    assert committed and sorted(warehouse.table("busy").version().columns) == sorted(
        committed
    )


def test_unknown_tables_and_snapshots_raise_not_found(spark, warehouse, small_lake):
    with pytest.raises(TableNotFoundError):
        warehouse.table("absent").history()
    with pytest.raises(TableNotFoundError):
        history_queries.load_history(spark, small_lake, "raw.absent")
    with pytest.raises(SnapshotNotFoundError):
        history_queries.read_as_of_snapshot(spark, small_lake, snapshot_id=-1)


def test_catalog_table_without_loads_has_empty_history(spark, rough_lake):
    assert history_queries.load_history(spark, rough_lake, "a.b.c").collect() == []


def test_compaction_preserves_time_travel(warehouse):
    table = warehouse.table("events")
    snapshot_ids = append_daily_rows(table, 4)
    old_files = set(table.read().inputFiles())

    assert compact(table) == (4, 4, 1)
    assert compact(table) == (1, 0, 1)
    assert old_files.isdisjoint(table.read().inputFiles())
    assert column(table.read(), "id") == [0, 1, 2, 3]
    assert_same_rows(table_as_of_snapshot(table, snapshot_ids[1]), [(0,), (1,)])
    assert column(table_as_of_time(table, day(2)), "id") == [0, 1, 2]
    assert table_as_of_time(table, day(-1)).isEmpty()


def test_compaction_skips_large_files_and_missing_tables(spark, warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "SMALL_FILE_BYTES", 10_000)
    table = warehouse.table("events")
    assert compact(table) is None
    table.append(spark.range(0, 50_000, 1, 1))
    large_files = table.read().inputFiles()
    append_daily_rows(table, 2)
    assert compact(table) == (3, 2, 2)
    assert set(large_files) < set(table.read().inputFiles())


def test_compaction_merges_small_files_written_with_large_file(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "SMALL_FILE_BYTES", 10_000)
    table = warehouse.table("events")
    table.append(spark.range(0, 50_000, 1, 1).union(spark.range(0, 8, 1, 8)))
    old_files = set(table.read().inputFiles())
    assert compact(table) == (9, 8, 2)
    assert compact(table) == (2, 0, 2)
    assert len(old_files & set(table.read().inputFiles())) == 1
    assert table.read().count() == 50_008
    assert maintenance.find_unreferenced_dirs(table) == []


def test_compaction_reduces_file_count_and_rewrites_dominant_file_last(
    spark, warehouse
):
    table = warehouse.table("events")
    table.append(spark.range(0, 50_000, 1, 1))
    append_daily_rows(table, 2)
    assert [compact(table) for _ in range(3)] == [(3, 2, 2), (2, 2, 1), (1, 0, 1)]


def test_time_travel_pushes_down_timestamp_filter(warehouse):
    table = warehouse.table("events")
    append_daily_rows(table, 2)
    assert "LessThanOrEqual(_load" in get_physical_plan(table_as_of_time(table, day(0)))


def test_interrupted_compaction_preserves_rows(warehouse):
    table = warehouse.table("events")
    append_daily_rows(table, 2)
    with stopping_before_commit("raw.events"):
        compact(table)
    assert column(table.read(), "id") == [0, 1]
    compact(table)
    assert column(table.read(), "id") == [0, 1]


def test_replaced_directories_are_reported_as_unreferenced(warehouse):
    table = warehouse.table("events")
    append_daily_rows(table, 2)
    version_before = table.version()
    assert maintenance.find_unreferenced_dirs(table) == []
    run_maintenance(warehouse, day(30))
    assert maintenance.find_unreferenced_dirs(table) == sorted(
        map(table.path_of, version_before.data + version_before.history)
    )


def inject_concurrent_job(table: Table, concurrent_job):
    """Patch the table to run `concurrent_job` after a write operation starts and before it commits."""
    write_rows = table.write_rows
    return mock.patch.object(
        table, "write_rows", lambda *args: (concurrent_job(), write_rows(*args))[1]
    )


def test_compaction_preserves_concurrent_append(spark, warehouse):
    table = warehouse.table("events")
    append_daily_rows(table, 2)
    with inject_concurrent_job(
        table, lambda: warehouse.table("events").append(spark.range(7, 8))
    ):
        compact(table)
    assert column(table.read(), "id") == [0, 1, 7]


def test_only_one_concurrent_compaction_commits(warehouse):
    table = warehouse.table("events")
    append_daily_rows(table, 2)
    with inject_concurrent_job(
        table, lambda: compact(warehouse.table("events"))
    ), pytest.raises(CommitFailedError):
        compact(table)
    assert column(table.read(), "id") == [0, 1]


def test_expiration_removes_snapshots_but_preserves_rows(warehouse):
    table = warehouse.table("events")
    assert expire_loads(table) is None
    snapshot_ids = append_daily_rows(table, 4)

    assert expire_loads(table, day(9)) == (2, 2)
    assert expire_loads(table, day(9)) == (0, 2)
    assert column(table.history(), "snapshot_id") == sorted(snapshot_ids[2:])
    assert column(table_as_of_snapshot(table, snapshot_ids[2]), "id") == [0, 1, 2]
    assert column(table_as_of_time(table, day(2)), "id") == [0, 1, 2]
    with pytest.raises(SnapshotNotFoundError):
        table_as_of_snapshot(table, snapshot_ids[1])
    with pytest.raises(SnapshotNotFoundError):
        table_as_of_time(table, day(1))
    assert expire_loads(table, day(99)) == (1, 1)
    assert column(table.history(), "snapshot_id") == [snapshot_ids[3]]
    assert column(table.read(), "id") == [0, 1, 2, 3]


def test_maintenance_continues_after_table_failure(warehouse):
    for name in ("a.broken", "b.sound"):
        append_daily_rows(warehouse.table(name), 2)
    # Intentionally corrupt a data file so that maintenance fails for this table.
    next(Path(warehouse.table("a.broken").folder).glob("data/*/*.parquet")).write_text(
        "not Parquet"
    )

    first_report_df, second_report_df = (
        run_maintenance(warehouse, day(30)) for _ in range(2)
    )
    failed_row = ("a.broken", "failed", None, None, None, None, None)
    assert_same_rows(
        first_report_df.drop("error"), [failed_row, ("b.sound", "ok", 2, 1, 1, 2, 1)]
    )
    assert_same_rows(
        second_report_df.drop("error"), [failed_row, ("b.sound", "ok", 2, 0, 1, 1, 1)]
    )
    assert "FAILED_READ_FILE" in column(first_report_df, "error")[1]
    assert warehouse.table("a.broken").history().count() == 2


def test_adopt_preserves_snapshot_ids_and_source_files(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "export")
    create_df(spark, "id long, snapshot_id long", [(1, 10), (2, 99)]).repartition(
        2
    ).write.parquet(source_path)
    table = warehouse.table("events")
    table.adopt(
        source_path, create_df(spark, "snapshot_id long, timestamp_ms long", [(10, 0)])
    )
    new_snapshot_id = table.append(spark.range(3, 4)).snapshot_id
    compact(table)

    assert_same_rows(table.read(), [(1, 10), (2, 99), (3, new_snapshot_id)])
    assert column(table_as_of_snapshot(table, new_snapshot_id), "id") == [1, 3]
    assert spark.read.parquet(source_path).count() == 2


def test_merge_rewrites_only_changed_day_partitions(spark, warehouse):
    def merge(*rows: tuple) -> list:
        incoming_df = create_df(spark, "day date, version int", rows)
        return merge_day_partitions(
            table,
            incoming_df,
            ["day"],
            lambda df: keep_latest(df, ["day"], ["version"]),
            "day",
        )

    table = warehouse.table("days")
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    merge((monday, 1), (tuesday, 5), (None, 1))
    monday_files = table.read([str(monday)]).inputFiles()
    with stopping_before_commit("raw.days"):
        merge((monday, 9))

    assert set(merge((tuesday, 2), (None, 2))) == {str(tuesday), None}
    assert_same_rows(table.read(), [(monday, 1), (tuesday, 5), (None, 2)])
    assert table.read([str(monday)]).inputFiles() == monday_files

    version_before = table.version()
    merge((monday, 0), (tuesday, 5))
    assert table.version() == version_before


def test_merge_fails_on_concurrent_write_conflict(spark, warehouse):
    def merge(table: Table, count: int) -> None:
        incoming_df = create_df(
            spark, "day date, count long", [(date(2024, 3, 4), count)]
        )
        merge_day_partitions(
            table,
            incoming_df,
            ["day"],
            lambda df: df.groupBy("day").sum().toDF("day", "count"),
            "day",
        )

    target_table = warehouse.table("days")
    merge(target_table, 1)
    with inject_concurrent_job(
        target_table, lambda: merge(warehouse.table("days"), 10)
    ), pytest.raises(CommitFailedError):
        merge(target_table, 100)
    assert column(target_table.read(), "count") == [11]
