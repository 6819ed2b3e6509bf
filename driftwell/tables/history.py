"""Load history and time travel queries.

Append-only tables need no historical copies: a snapshot consists of the rows from all loads committed up to it.
A *log* has one row per load: snapshot_id, full_name and timestamp_ms. Commits are ordered by timestamp, then ID,
and a stored table's log breaks timestamp ties more precisely. Logs grow with the data, so they are joined rather
than collected to the driver.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    expr,
    isnull,
    lit,
    size,
    struct,
)

from driftwell.errors import SnapshotNotFoundError
from driftwell.functions.syntax import literal, quoted, struct_of
from driftwell.functions.times import timestamp_millis
from driftwell.operators.frames import named_columns
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.tables.table import COMMIT_ORDER, Table
from driftwell.tables.versions import LOAD_COLUMN

RETENTION_DAYS = 7

_HISTORY_COLUMNS = (
    "snapshot_id",
    "timestamp_ms",
    "load_no",
    "rows_added",
    "total_rows",
    "is_current",
)


def commit_order_expr(log: DataFrame) -> str:
    """Return a SQL struct expression that sorts a log's loads in commit order."""
    return struct_of(_commit_order_columns(log))


def loads_as_of_time(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the loads committed at or before `as_of`."""
    return log.filter(f"timestamp_ms <= {timestamp_millis(as_of)}")


def loads_as_of_snapshot(log: DataFrame, snapshot_id: int) -> DataFrame:
    """Return the loads up to and including a snapshot. Raises if the snapshot is not in the log."""
    return _loads_as_of(log, _find_load(log, snapshot_id))


def filter_rows_by_loads(
    df: DataFrame, loads: DataFrame, load_column: str = "snapshot_id"
) -> DataFrame:
    """Filter `df` to the rows added by the given loads."""
    load_ids = loads.select(*named_columns(_load="snapshot_id"))
    return df.join(load_ids, df[load_column] == load_ids["_load"], "left_semi")


def with_commit_time(df: DataFrame, log: DataFrame) -> DataFrame:
    """Add timestamp_ms by joining to the log on snapshot_id. Rows with no matching load are dropped."""
    return df.join(log.select("snapshot_id", "timestamp_ms"), "snapshot_id")


def describe_loads(
    log: DataFrame, df: DataFrame, load_column: str = "snapshot_id"
) -> DataFrame:
    """Return one table's loads in commit order, with added and cumulative row counts."""
    history = _with_running_totals(
        log, df.groupBy(*named_columns(snapshot_id=load_column)).count()
    )
    return history.select(*_HISTORY_COLUMNS).orderBy("load_no")


def describe_snapshots(table: Table) -> DataFrame:
    """Return `describe_loads` statistics for a stored table's retained snapshots. Totals include expired loads.

    Also includes the table's `filled_cells` (non-null cell count) and `column_names` as of each snapshot.
    """
    version = table.require()
    non_null_count = size(
        array_remove(
            array(lit(True), *(isnull(quoted(name)) for name in version.columns)), True
        )
    )
    df = table.read(with_load=True).select(
        col(LOAD_COLUMN).alias("snapshot_id"), non_null_count.alias("filled")
    )
    # Columns are only appended, so a snapshot's schema ends just before the first column added by a later load.
    first_index_by_load = {}
    for index, name in enumerate(version.columns):
        if name in version.added_by:
            first_index_by_load.setdefault(version.added_by[name], index)
    map_args = ", ".join(
        f"{load_id}L, {index}" for load_id, index in first_index_by_load.items()
    )
    history = _with_running_totals(
        table.history(with_expired=True),
        df.groupBy("snapshot_id").agg(
            *named_columns(count="count(*)", filled="sum(filled)")
        ),
        filled_cells=("sum", "coalesce(filled, 0)"),
        grown_at=(
            "max",
            f"map({map_args})[snapshot_id]" if first_index_by_load else "int(NULL)",
        ),
    )
    column_counts = ", ".join(
        map(str, [*first_index_by_load.values(), len(version.columns)])
    )
    column_count_expr = f"array_min(filter(array({column_counts}), width -> width > coalesce(grown_at, -1)))"
    names_expr = f"array_join(slice(array({', '.join(map(literal, version.columns))}), 1, {column_count_expr}), ',')"
    retained = history.filter("NOT is_expired")
    return retained.select(
        "full_name",
        *_HISTORY_COLUMNS,
        "filled_cells",
        *named_columns(column_names=names_expr),
    )


def snapshot_at_position(log: DataFrame, load_no: int) -> int | None:
    """Return the snapshot ID of a table's nth load in commit order (1-based), or None if there is none."""
    numbered = _commit_order_window(log).scan(log, running={"load_no": ("sum", "1")})
    load = numbered.filter(f"load_no = {load_no}").first()
    return load.snapshot_id if load else None


def table_as_of_time(table: Table, as_of: datetime) -> DataFrame:
    """Read a stored table as of a timestamp. Raises if the corresponding snapshot has expired."""
    loads = loads_as_of_time(table.history(with_expired=True), as_of)
    if table.version().expired and loads.selectExpr("bool_and(is_expired)").first()[0]:
        raise SnapshotNotFoundError(
            f"The snapshot of {table.name} at {as_of} has expired"
        )
    return _read_rows_as_of(table, loads, timestamp_millis(as_of))


def table_as_of_snapshot(table: Table, snapshot_id: int) -> DataFrame:
    """Read a stored table as of a snapshot. Raises if the snapshot is unknown or has expired."""
    load = _find_load(table.history(), snapshot_id)
    return _read_rows_as_of(
        table, _loads_as_of(table.history(with_expired=True), load), load.timestamp_ms
    )


def _read_rows_as_of(table: Table, loads: DataFrame, timestamp_ms: int) -> DataFrame:
    """Read rows from the given loads, excluding columns added later. `timestamp_ms` lets the scan skip newer files."""
    version = table.require()
    schema_change_loads = loads.filter(
        col("snapshot_id").isin(*set(version.added_by.values()))
    )
    applied_ids = {load.snapshot_id for load in schema_change_loads.collect()}
    columns = [
        name
        for name in version.columns
        if name not in version.added_by or version.added_by[name] in applied_ids
    ]
    time_column = version.load_time_column
    df = table.read_folders(version.data, version.stored_schema).filter(
        f"{time_column} IS NULL OR {time_column} <= {timestamp_ms}"
    )
    return filter_rows_by_loads(df, loads, version.load_column).select(
        *map(quoted, columns or version.columns)
    )


def _find_load(log: DataFrame, snapshot_id: int) -> Row:
    if load := log.filter(col("snapshot_id") == snapshot_id).first():
        return load
    raise SnapshotNotFoundError(f"Snapshot {snapshot_id} is unknown or has expired")


def _loads_as_of(log: DataFrame, load: Row) -> DataFrame:
    upper_bound = struct(
        *(
            lit(load[name]).cast("long").alias(name)
            for name in _commit_order_columns(log)
        )
    )
    return log.filter(f"timestamp_ms <= {load.timestamp_ms}").filter(
        expr(commit_order_expr(log)) <= upper_bound
    )


def _with_running_totals(
    log: DataFrame, load_counts: DataFrame, **aggregates: tuple[str, str]
) -> DataFrame:
    loads = log.join(load_counts, "snapshot_id", "left").withColumn(
        "rows_added", expr("coalesce(count, 0)")
    )
    aggregates |= {"load_no": ("sum", "1"), "total_rows": ("sum", "rows_added")}
    history = _commit_order_window(log).scan(
        loads, running=aggregates, following={"next_id": "snapshot_id"}
    )
    return history.selectExpr("*", "next_id IS NULL AS is_current")


def _commit_order_columns(log: DataFrame) -> list[str]:
    return [name for name in COMMIT_ORDER if name in log.columns]


def _commit_order_window(log: DataFrame) -> RangePartitionedWindow:
    return RangePartitionedWindow(
        sample_for_boundaries(log), ["full_name"], _commit_order_columns(log)
    )
