"""Nightly table maintenance: compact small files, then expire old load history."""

import logging
import math
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame

from driftwell.errors import CommitFailedError
from driftwell.files import MEGABYTE, HadoopFileSystem, StorageUsage
from driftwell.functions.times import timestamp_millis, utc_clock
from driftwell.operators.frames import report_frame, write_counted
from driftwell.session import run_concurrently
from driftwell.tables.history import RETENTION_DAYS, commit_order_expr
from driftwell.tables.table import HISTORY_SCHEMA, Table
from driftwell.tables.versions import Version, get_partition_day
from driftwell.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 * MEGABYTE
TARGET_FILE_BYTES = 128 * MEGABYTE

MAINTENANCE_REPORT_SCHEMA = """full_name string, status string, row_count long, snapshots_expired long, snapshots_kept long,
    files_before long, files_after long, error string"""


class Compaction(NamedTuple):
    """Data file counts before and after compaction, and the number of files rewritten."""

    files_before: int
    files_rewritten: int
    files_after: int


class ExpirationResult(NamedTuple):
    """The number of loads expired and retained by one expiration run."""

    expired: int
    kept: int


def compact(table: Table) -> Compaction | None:
    """Compact a table's small files into fewer, larger ones. Return None if the table does not exist.

    Large files are not rewritten, so the cost scales with the data loaded since the last run. Rows keep their
    load ID, so past snapshots are unaffected. Loads committed concurrently are preserved.
    """
    version = table.version()
    if not version.number:
        log.warning("Not compacting %s: no such table", table.name)
        return None
    paths_by_folder = {
        folder: _split_folder_by_file_size(table, folder) for folder in version.data
    }
    usage_by_path = {
        path: usage
        for paths in paths_by_folder.values()
        for path, usage in paths.items()
    }
    files_before = _sum_usage(usage_by_path, usage_by_path).files
    candidates = _find_compaction_candidates(version, usage_by_path)
    if not candidates:
        return Compaction(files_before, 0, files_before)

    file_count, size = _sum_usage(usage_by_path, candidates)
    source_df = table.read_folders(candidates, version.stored_schema)
    compacted_df = (
        source_df
        if version.day
        else source_df.coalesce(_get_output_file_count(table, file_count, size))
    )
    (new_folders, written_count), expected_count = run_concurrently(
        table.spark,
        [lambda: table.write_rows(compacted_df, version.day), source_df.count],
    )
    if written_count != expected_count:
        raise CommitFailedError(
            f"Compaction of {table.name} wrote {written_count} of {expected_count} rows"
        )
    rewritten_paths = set(candidates)
    affected_folders = [
        folder
        for folder, paths in paths_by_folder.items()
        if not rewritten_paths.isdisjoint(paths)
    ]
    retained_paths = [
        path
        for folder in affected_folders
        for path in paths_by_folder[folder]
        if path not in rewritten_paths
    ]
    table.commit(
        lambda latest: replace(
            latest,
            data=_replace_folders(
                latest.data, affected_folders, retained_paths + new_folders
            ),
        )
    )
    files_written = sum(
        _get_storage_usage(table, folder).files for folder in new_folders
    )
    log.info("Rewrote %d files of %s as %d", file_count, table.name, files_written)
    return Compaction(
        files_before, file_count, files_before - file_count + files_written
    )


def expire_loads(
    table: Table, clock: datetime | None = None, retention_days: float = RETENTION_DAYS
) -> ExpirationResult | None:
    """Expire loads older than the retention period from the history, always keeping the latest. Data is unchanged.

    Expired load IDs are stored separately, because their rows still belong to every later snapshot. Returns None if
    the table does not exist.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    version = table.version()
    if not version.number:
        log.warning("Not expiring %s: no such table", table.name)
        return None
    if not version.history:
        return ExpirationResult(0, 0)
    history_df = table.read_folders(version.history, HISTORY_SCHEMA)
    commit_order = commit_order_expr(history_df)
    cutoff_ms = timestamp_millis(utc_clock(clock) - timedelta(days=retention_days))
    loads_df = (
        history_df.withColumn(
            "newest", history_df.selectExpr(f"max({commit_order})").scalar()
        )
        .selectExpr(
            *history_df.columns,
            f"timestamp_ms < {cutoff_ms} AND {commit_order} < newest AS expired",
        )
        .hint("rebalance")
    )
    folder = table.new_folder("history")
    result = ExpirationResult(
        *write_counted(
            loads_df,
            table.path_of(folder),
            ["expired", "NOT expired"],
            partition_by="expired",
        )
    )
    retained_folders = [f"{folder}/expired=false"] if result.kept else []
    expired_folders = [f"{folder}/expired=true"] if result.expired else []
    table.commit(
        lambda latest: replace(
            latest,
            history=_replace_folders(latest.history, version.history, retained_folders),
            expired=latest.expired + expired_folders,
        )
    )
    return result


def remove_loads(table: Table, loads: DataFrame) -> None:
    """Delete the rows of the given loads, identified by snapshot_id. Only folders with matching rows are rewritten."""
    version = table.require()
    load_ids_df = loads.select("snapshot_id").toDF(version.load_column)
    data_df = table.read_folders(version.data, version.stored_schema)
    locations_df = data_df.selectExpr(
        version.load_column, "regexp_replace(input_file_name(), '[^/]*$', '') AS folder"
    )
    folder_rows = (
        locations_df.join(load_ids_df, load_ids_df.columns, "left_semi")
        .select("folder")
        .distinct()
        .collect()
    )
    folders = [_strip_scheme(unquote(row.folder)) for row in folder_rows]

    def is_affected(entry: str) -> bool:
        path = _strip_scheme(
            HadoopFileSystem(table.spark, table.path_of(entry)).qualified(
                table.path_of(entry)
            )
        )
        return any(
            folder.startswith(f"{path}/") or folder == f"{posixpath.dirname(path)}/"
            for folder in folders
        )

    if affected_paths := [entry for entry in version.data if is_affected(entry)]:
        remaining_df = table.read_folders(affected_paths, version.stored_schema).join(
            load_ids_df, load_ids_df.columns, "left_anti"
        )
        new_folders, _ = table.write_rows(remaining_df, version.day)
        table.commit(
            lambda latest: replace(
                latest, data=_replace_folders(latest.data, affected_paths, new_folders)
            )
        )


def run_maintenance(
    warehouse: Warehouse,
    clock: datetime | None = None,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Run compaction and expiration on every table, returning one status row each. Failures are isolated per table."""
    jobs = [
        partial(_maintain_table, table, clock, retention_days)
        for table in warehouse.tables()
    ]
    return report_frame(
        warehouse.spark,
        run_concurrently(warehouse.spark, jobs),
        MAINTENANCE_REPORT_SCHEMA,
    )


def find_unreferenced_dirs(table: Table) -> list[str]:
    """List table folders that the latest version does not reference, such as those replaced or left by aborted jobs.

    The result includes uncommitted output of running jobs, and running queries may still read replaced folders. This
    function therefore deletes nothing; the storage owner is responsible for removing folders once they are old enough.
    """
    version = table.require()
    referenced = {
        "/".join(folder.split("/")[:2])
        for folder in (*version.data, *version.history, *version.expired)
    }
    fs = HadoopFileSystem(table.spark, table.folder)
    folders = (
        f"{kind}/{name}"
        for kind in ("data", "history")
        for name in fs.names(table.path_of(kind))
    )
    return [table.path_of(folder) for folder in folders if folder not in referenced]


def _maintain_table(
    table: Table, clock: datetime | None, retention_days: float
) -> dict:
    try:
        compaction = compact(table)
        # Counting opens every file, so an unreadable table fails here, before its history is expired.
        row_count = table.read().count()
        expiration = expire_loads(table, clock, retention_days)
    except Exception as error:
        reason = str(error).partition("\n\tat ")[0]
        log.error("Maintenance of %s failed: %s", table.name, reason)
        return {"full_name": table.name, "status": "failed", "error": reason}
    return {
        "full_name": table.name,
        "status": "ok",
        "row_count": row_count,
        "snapshots_expired": expiration.expired,
        "snapshots_kept": expiration.kept,
        "files_before": compaction.files_before,
        "files_after": compaction.files_after,
    }


def _get_storage_usage(table: Table, folder: str) -> StorageUsage:
    path = table.path_of(folder)
    return HadoopFileSystem(table.spark, path).usage(path)


def _strip_scheme(path: str) -> str:
    return re.sub(r"\A\w+:/*", "", path)


def _split_folder_by_file_size(table: Table, folder: str) -> dict[str, StorageUsage]:
    """Return storage usage per file if the folder mixes small and large files, otherwise for the folder as a whole."""
    folder_usage = _get_storage_usage(table, folder)
    if folder_usage.size >= SMALL_FILE_BYTES and folder_usage.files > 1:
        file_sizes = HadoopFileSystem(table.spark, table.path_of(folder)).data_files(
            table.path_of(folder)
        )
        if min(file_sizes.values()) < SMALL_FILE_BYTES <= max(file_sizes.values()):
            return {
                folder + name: StorageUsage(1, size)
                for name, size in file_sizes.items()
            }
    return {folder: folder_usage}


def _find_compaction_candidates(
    version: Version, usage_by_path: dict[str, StorageUsage]
) -> list[str]:
    """Return the small-file paths of each day partition (or unpartitioned table) that has more than one small file.

    A single file larger than the others combined is skipped if compacting only the others still reduces the file count.
    """
    paths_by_day = defaultdict(list)
    for path, (file_count, size) in sorted(
        usage_by_path.items(), key=lambda entry: entry[1].size
    ):
        if size < file_count * SMALL_FILE_BYTES:
            paths_by_day[get_partition_day(path) if version.day else None].append(path)
    candidates = []
    for *smaller_paths, largest in paths_by_day.values():
        smaller_usage = _sum_usage(usage_by_path, smaller_paths)
        if (
            smaller_usage.files > 1
            and usage_by_path[largest].files == 1
            and usage_by_path[largest].size > smaller_usage.size
        ):
            candidates += smaller_paths
        elif smaller_usage.files + usage_by_path[largest].files > 1:
            candidates += [*smaller_paths, largest]
    return candidates


def _sum_usage(
    usage_by_path: dict[str, StorageUsage], paths: Iterable[str]
) -> StorageUsage:
    usages = [usage_by_path[path] for path in paths]
    return StorageUsage(
        sum(usage.files for usage in usages), sum(usage.size for usage in usages)
    )


def _get_output_file_count(table: Table, file_count: int, size: int) -> int:
    """Return the file count for the target file size, raised for parallelism to at most a quarter of the input count."""
    parallelism = table.spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(size / TARGET_FILE_BYTES),
        min(parallelism, file_count // 4, size // MEGABYTE),
    )


def _replace_folders(folders: list[str], old: list[str], new: list[str]) -> list[str]:
    replaced = set(old)
    if not replaced <= set(folders):
        raise CommitFailedError("Another job replaced the same files first")
    return [folder for folder in folders if folder not in replaced] + new
