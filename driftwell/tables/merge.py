"""Incremental updates for day-partitioned tables. Only the partitions affected by incoming rows are read."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, broadcast, expr, lit

from driftwell.functions.syntax import column_list, quoted
from driftwell.operators.frames import named_columns
from driftwell.operators.placement import repartition_by_key_range, is_broadcastable
from driftwell.session import materialize, scratch_scope
from driftwell.tables.table import Table
from driftwell.tables.versions import BatchId, Day

# Approximate sample size for large batches. Checking a sample first detects most of the changed partitions.
PROBE_ROWS = 25_000


def merge_day_partitions(
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    day: str,
    batch: BatchId | None = None,
    derived: Mapping[str, str] | None = None,
) -> list[Day]:
    """Upsert rows into a keyed table, rewriting only the day partitions that change.

    `incoming_df` has the table's columns and one row per key. `merge_fn` reduces the union of existing and incoming rows
    to one row per key. `day` is a SQL expression for a key's date, and `keys` should start with a time column.
    `derived` maps derived columns to their SQL expressions. They are dropped for the merge and recomputed on write.

    Returns the days for which downstream tables must be refreshed. For a micro-batch, replayed or not, these are the
    days it changed. Any other run may be resuming an interrupted one, so it returns every day in the input.
    """
    version = table.version(before=batch)
    derived_columns = {
        name: expr(expression) for name, expression in (derived or {}).items()
    }
    base_df = incoming_df.drop(*derived_columns)

    def read_partitions(days: list[Day]) -> DataFrame:
        return table.read_folders(version.folders_of(days), base_df.schema)

    def find_changed_days(rows: DataFrame, days: list[Day]) -> list[Day]:
        candidates_df = _prefilter_by_key_hash(read_partitions(days), rows, keys)
        return _get_distinct_days(
            merge_fn(candidates_df.unionByName(rows))
            .select(*candidates_df.columns)
            .subtract(candidates_df),
            day,
        )

    def write_partitions(partitioned_df: DataFrame) -> list[Day]:
        output_df = partitioned_df.withColumns(derived_columns).select(
            *map(quoted, incoming_df.columns)
        )
        return table.replace_days(
            output_df, day, batch, read_at=version, ranged_by=keys
        )

    with scratch_scope():
        updates_df = materialize(base_df)
        if not version.data and not table.version().holds(batch):
            return write_partitions(repartition_by_key_range(updates_df, keys))
        incoming_days, changed_days = _get_distinct_days(updates_df, day), []
        if (num_buckets := updates_df.count() // PROBE_ROWS) > 1:
            changed_days += find_changed_days(
                updates_df.filter(
                    f"pmod(xxhash64({column_list(keys)}), {num_buckets}) = 0"
                ),
                incoming_days,
            )
        if remaining_days := [
            partition_day
            for partition_day in incoming_days
            if partition_day not in changed_days
        ]:
            changed_days += find_changed_days(
                _filter_by_days(updates_df, day, remaining_days), remaining_days
            )
        if changed_days:
            write_partitions(
                merge_fn(
                    repartition_by_key_range(
                        read_partitions(changed_days).unionByName(
                            _filter_by_days(updates_df, day, changed_days)
                        ),
                        keys,
                    )
                )
            )
    return changed_days if batch else incoming_days


def append_new_rows(
    table: Table,
    incoming_df: DataFrame,
    day: str,
    batch: BatchId | None = None,
    shared: Sequence[str] = (),
) -> int:
    """Append the distinct rows that are not already in the table, and return the number written.

    Deduplicating against the table itself catches duplicates however late they arrive, with no separate state store.
    `shared` optionally names columns whose values are common to rows that arrive together. Existing rows are then
    looked up by those columns, which is much cheaper. Deduplication always compares full rows.
    """
    version = table.version()
    sort_columns = list(dict.fromkeys([*shared, *incoming_df.columns]))
    columns = [quoted(name) for name in incoming_df.columns]
    flagged_df = incoming_df.selectExpr(*columns, "true AS _is_new")
    with scratch_scope():
        if version.data:
            existing_df = table.read(
                _get_distinct_days(incoming_df, version.day) if version.day else None
            )
            candidates_df = _prefilter_by_key_hash(
                existing_df, incoming_df, shared or incoming_df.columns
            )
            flagged_df = flagged_df.union(
                candidates_df.selectExpr(*columns, "false AS _is_new")
            )
        partitioned_df = repartition_by_key_range(
            flagged_df.select("*", *named_columns(_row_day=version.day or day)),
            ["_row_day", *sort_columns],
        )
        new_rows_df = (
            partitioned_df.groupBy("_row_day", *columns)
            .agg(*named_columns(_is_new="bool_and(_is_new)"))
            .filter("_is_new")
        )
        return table.append(
            new_rows_df.select(*columns), day=day, batch=batch, ranged_by=sort_columns
        ).rows_written


def _prefilter_by_key_hash(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join existing rows to the incoming key hashes, or return them unfiltered if there are too many to broadcast."""
    key_hash = named_columns(_key_hash=f"xxhash64({column_list(keys)})")
    hashes_df = materialize(incoming_df.select(*key_hash).distinct())
    if not is_broadcastable(hashes_df):
        hashes_df = materialize(
            existing_df.select(*key_hash)
            .distinct()
            .join(hashes_df, "_key_hash", "left_semi")
        )
    if not is_broadcastable(hashes_df):
        return existing_df
    candidates_df = existing_df.select("*", *key_hash).join(
        broadcast(hashes_df), "_key_hash", "left_semi"
    )
    return materialize(candidates_df.drop("_key_hash"))


def _filter_by_days(rows: DataFrame, day: str, days: list[Day]) -> DataFrame:
    return rows.filter(
        array_contains(
            lit([partition_day or "" for partition_day in days]),
            expr(f"nvl(string({day}), '')"),
        )
    )


def _get_distinct_days(rows: DataFrame, day: str) -> list[Day]:
    return [
        row[0]
        for row in rows.select(*named_columns(day=day))
        .distinct()
        .selectExpr("string(day)")
        .collect()
    ]
