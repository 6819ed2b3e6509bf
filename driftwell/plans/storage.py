"""Storage reports built from the data lake's catalog, commit log and file listing. Data files are never modified."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from driftwell.functions.syntax import literal
from driftwell.functions.times import timestamp_literal, utc_clock
from driftwell.operators.frames import named_columns
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.session import run_concurrently
from driftwell.tables.history import RETENTION_DAYS, commit_order_expr
from driftwell.tables.maintenance import (
    SMALL_FILE_BYTES,
    TARGET_FILE_BYTES,
    expire_loads,
)
from driftwell.tables.warehouse import Warehouse

LOG_NAMESPACE = "logged"
ORPHAN_GRACE_PERIOD = timedelta(days=1)

_LOAD_KEY = ["snapshot_id", "full_name"]


def build_table_inventory(
    catalog: DataFrame, log: DataFrame, files: DataFrame
) -> DataFrame:
    """List every registered table with its namespace, current snapshot and storage usage."""
    snapshot_stats = log.groupBy("full_name").agg(
        *named_columns(
            snapshot_count="count(1)", newest=f"max({commit_order_expr(log)})"
        )
    )
    file_stats = files.groupBy("full_name").agg(
        *named_columns(
            file_count="count(1)",
            small_file_count=f"count_if(size_bytes < {SMALL_FILE_BYTES})",
            total_bytes="sum(size_bytes)",
        )
    )
    tables = (
        catalog.select("full_name")
        .join(snapshot_stats, "full_name", "left")
        .join(file_stats, "full_name", "left")
    )
    return tables.select(
        "full_name",
        *named_columns(
            namespace_name="IF(contains(full_name, '.'), substring_index(full_name, '.', 1), NULL)",
            short_name="substr(full_name, instr(full_name, '.') + 1)",
            snapshot_count="coalesce(snapshot_count, 0)",
            current_snapshot_id="newest.snapshot_id",
            current_timestamp_ms="newest.timestamp_ms",
            file_count="coalesce(file_count, 0)",
            small_file_count="coalesce(small_file_count, 0)",
            total_bytes="coalesce(total_bytes, 0)",
        ),
    )


def plan_compaction_groups(files: DataFrame, log: DataFrame) -> DataFrame:
    """Bin-pack each table's small committed files into compaction groups within the target file size.

    Files are sorted oldest first to preserve time locality, then grouped by their cumulative start offset.
    A new group starts every (target - small) bytes, which leaves headroom for the last file in each group.
    """

    def filter_small_files(df: DataFrame) -> DataFrame:
        return df.filter(f"size_bytes >= 0 AND size_bytes < {SMALL_FILE_BYTES}")

    window = RangePartitionedWindow(
        filter_small_files(sample_for_boundaries(files)),
        ["full_name"],
        ["modified_at", "file_path"],
    )
    with_offsets = window.scan(
        filter_small_files(files).join(log, _LOAD_KEY, "left_semi"),
        running={"end_offset": ("sum", "size_bytes")},
        previous={"has_previous": "true"},
        following={"has_next": "true"},
    )
    group_no_expr = (
        f"(end_offset - size_bytes) div {TARGET_FILE_BYTES - SMALL_FILE_BYTES} + 1"
    )
    return with_offsets.filter("has_previous OR has_next").select(
        "file_path", "full_name", "size_bytes", *named_columns(group_no=group_no_expr)
    )


def find_orphan_files(
    files: DataFrame,
    log: DataFrame,
    catalog: DataFrame,
    clock: datetime | None = None,
    grace_period: timedelta = ORPHAN_GRACE_PERIOD,
) -> DataFrame:
    """Return files that belong to no committed load.

    Files modified within `grace_period` are skipped because they may belong to a load still in progress.
    """
    reason_expr = """CASE WHEN registered IS NULL THEN 'unknown_table'
        WHEN snapshot_id IS NULL THEN 'no_load'
        WHEN logged IS NULL THEN 'unlogged_load' END"""
    return (
        files.filter(
            f"modified_at < {timestamp_literal(utc_clock(clock) - grace_period)}"
        )
        .join(
            broadcast_if_small(catalog).selectExpr("full_name", "true AS registered"),
            "full_name",
            "left",
        )
        .join(log.selectExpr(*_LOAD_KEY, "true AS logged"), _LOAD_KEY, "left")
        .select(
            "file_path",
            "full_name",
            "size_bytes",
            "modified_at",
            *named_columns(reason=reason_expr),
        )
        .filter("reason IS NOT NULL")
    )


def expire_log(
    warehouse: Warehouse,
    log: DataFrame,
    clock: datetime | None = None,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Expire snapshots in a multi-table commit log and return each snapshot's outcome: current, kept or expired.

    On the first run, each table's log is imported as the history of a warehouse table named `logged.<full_name>`.
    """

    def expire_table_snapshots(table_name: str) -> DataFrame:
        table = warehouse.table(f"{LOG_NAMESPACE}.{table_name}")
        if not table.exists():
            table.adopt(None, log.filter(f"full_name = {literal(table_name)}"))
        expire_loads(table, clock, retention_days)
        loads = table.history(with_expired=True)
        commit_order = commit_order_expr(loads)
        outcome_expr = f"CASE WHEN is_expired THEN 'expired' WHEN {commit_order} < newest THEN 'kept' ELSE 'current' END"
        with_latest_commit = loads.withColumn(
            "newest", table.history().selectExpr(f"max({commit_order})").scalar()
        )
        return with_latest_commit.selectExpr(
            "snapshot_id", literal(table_name), "timestamp_ms", outcome_expr
        )

    jobs = [
        partial(expire_table_snapshots, name)
        for (name,) in log.select("full_name").distinct().collect()
    ]
    empty_result = log.limit(0).selectExpr(
        "snapshot_id", "full_name", "timestamp_ms", "'' AS outcome"
    )
    return reduce(
        DataFrame.union, run_concurrently(warehouse.spark, jobs), empty_result
    )
