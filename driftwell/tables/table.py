"""A versioned table stored as plain Parquet folders, with schema evolution on load.

<table>/data/<write id>/      data files
        history/<write id>/   load history, one row per load
        versions/<n>/         manifest with the schema and committed folders
"""

import logging
import secrets
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from driftwell.errors import CommitFailedError, SchemaConflictError, TableNotFoundError
from driftwell.files import HadoopFileSystem
from driftwell.functions.syntax import quoted
from driftwell.functions.times import timestamp_millis
from driftwell.operators.frames import empty_frame, named_columns, write_counted
from driftwell.operators.placement import read_parquet
from driftwell.operators.schemas import (
    SchemaDrift,
    column_types,
    evolve_schema,
    normalize_column_types,
    detect_schema_drift,
    build_schema,
)
from driftwell.session import run_concurrently
from driftwell.tables.versions import (
    LOAD_COLUMN,
    LOAD_TIME_COLUMN,
    BatchId,
    Day,
    Version,
    VersionStore,
    get_partition_day,
)

log = logging.getLogger(__name__)

# Loads with the same millisecond timestamp are ordered by commit number, then by the time they were received.
COMMIT_ORDER = ("timestamp_ms", "commit_no", "received_us", "snapshot_id")
HISTORY_SCHEMA = build_schema((name, "long") for name in COMMIT_ORDER)

_DAY_COLUMN = "_day"


@dataclass(frozen=True)
class AppendResult:
    """The result of an append. `drift` is measured before schema evolution, and is None for a new table."""

    table: str
    rows_written: int
    columns: list[str]
    drift: SchemaDrift | None = None
    snapshot_id: int | None = None


class Table:
    """A handle to a table that may not exist yet. DataFrames are pinned to the version they were read from."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        before_first_commit: Callable[[], None],
    ):
        self._before_first_commit = before_first_commit
        self.spark = spark
        self.name = name
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._versions = VersionStore(self._files, folder)

    def version(self, before: BatchId | None = None) -> Version:
        """Return the latest version, or the latest that does not include the batch `before`."""
        return self._versions.newest(before)

    def exists(self) -> bool:
        return self._versions.has(1)

    def require(self) -> Version:
        """Return the latest version, raising TableNotFoundError if the table does not exist."""
        version = self.version()
        if not version.number:
            raise TableNotFoundError(f"Table {self.name} does not exist")
        return version

    def read(
        self, days: Collection[Day] | None = None, with_load: bool = False
    ) -> DataFrame:
        """Read the whole table or the given day partitions. A column is null in rows written before it was added.

        `with_load` adds each row's load ID as LOAD_COLUMN.
        """
        version = self.require()
        if not with_load:
            return self.read_folders(version.folders_of(days), version.schema)
        df = self.read_folders(version.folders_of(days), version.stored_schema)
        return df.select(
            *map(quoted, version.columns),
            col(quoted(version.load_column)).alias(LOAD_COLUMN),
        )

    def history(self, with_expired: bool = False) -> DataFrame:
        """Return the COMMIT_ORDER columns, full_name and is_expired for each load, optionally including expired loads."""
        version = self.require()
        active_df = self.read_folders(version.history, HISTORY_SCHEMA).selectExpr(
            "*", "false AS is_expired"
        )
        expired_df = self.read_folders(
            version.expired if with_expired else [], HISTORY_SCHEMA
        ).selectExpr("*", "true")
        return active_df.union(expired_df).withColumn("full_name", lit(self.name))

    def append(
        self,
        df: DataFrame,
        *,
        clock: datetime | None = None,
        day: str | None = None,
        batch: BatchId | None = None,
        ranged_by: Sequence[str] = (),
    ) -> AppendResult:
        """Append rows as one load, creating the table or adding columns as needed. Empty input still records a load.

        `day` is a SQL date expression used to partition a new table by day. See `write_rows` for
        `ranged_by`.
        """
        snapshot_id = secrets.randbits(63)
        timestamp_literal = f"{timestamp_millis(clock)}L"
        load_df = self.spark.range(1, numPartitions=1).select(
            *named_columns(
                snapshot_id=f"{snapshot_id}L", timestamp_ms=timestamp_literal
            )
        )
        with_metadata_df = df.selectExpr(
            "*",
            f"{snapshot_id}L AS {LOAD_COLUMN}",
            f"{timestamp_literal} AS {LOAD_TIME_COLUMN}",
        )
        first_load_ids = dict.fromkeys(df.columns, snapshot_id)
        result = self.append_loads(
            with_metadata_df,
            load_df,
            first_load_ids,
            day=day,
            batch=batch,
            ranged_by=ranged_by,
        )
        return replace(result, snapshot_id=snapshot_id)

    def append_loads(
        self,
        df: DataFrame,
        loads: DataFrame,
        first_load_ids: Mapping[str, int] | None = None,
        *,
        day: str | None = None,
        batch: BatchId | None = None,
        ranged_by: Sequence[str] = (),
    ) -> AppendResult:
        """Append multiple loads in one write. `df` has LOAD_COLUMN and LOAD_TIME_COLUMN; `loads` has the history rows.

        `first_load_ids` maps each column to the ID of the first of these loads that contains it.
        """
        base_version = self.version()
        df = normalize_column_types(df)
        metadata_columns = {
            LOAD_COLUMN: base_version.load_column,
            LOAD_TIME_COLUMN: base_version.load_time_column,
        }
        incoming_schema = StructType(
            [field for field in df.schema if field.name not in metadata_columns]
        )
        if base_version.holds(batch):
            return AppendResult(self.name, 0, incoming_schema.names)
        if base_version.load_column in incoming_schema.names:
            raise SchemaConflictError(
                f"Column {base_version.load_column!r} of {self.name} is filled in by each load"
            )
        day = base_version.day if base_version.number else day

        def evolve_version(version: Version) -> Version:
            added_by = {
                name: load_id
                for name, load_id in (first_load_ids or {}).items()
                if name not in version.columns
            }
            columns = column_types(evolve_schema(version.schema, incoming_schema))
            return replace(
                version, columns=columns, added_by=version.added_by | added_by, day=day
            )

        target_version = evolve_version(base_version)
        aligned_df = df.withColumnsRenamed(metadata_columns).to(
            target_version.stored_schema
        )
        loads = loads.selectExpr("*", f"{base_version.number + 1}L AS commit_no")
        (data_folders, row_count), history_folder = run_concurrently(
            self.spark,
            [
                lambda: self.write_rows(aligned_df, day, ranged_by),
                lambda: self.write_history(loads),
            ],
        )

        def add_loads(latest: Version) -> Version:
            evolved_version = evolve_version(latest)
            if (
                not target_version.columns.items() <= evolved_version.columns.items()
                or latest.load_column != base_version.load_column
            ):
                raise CommitFailedError(
                    f"Another writer gave {self.name} other columns"
                )
            return replace(
                evolved_version,
                data=latest.data + data_folders,
                history=[*latest.history, history_folder],
            )

        self.commit(add_loads, batch)
        drift = (
            detect_schema_drift(base_version.schema, incoming_schema)
            if base_version.number
            else None
        )
        log.info(
            "Appended %d rows of %d columns to %s; drift: %s",
            row_count,
            len(incoming_schema),
            self.name,
            drift,
        )
        return AppendResult(self.name, row_count, incoming_schema.names, drift)

    def overwrite(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Overwrite the whole table, including its schema and history."""
        df = normalize_column_types(df)
        schema = evolve_schema(StructType(), df.schema)
        self.replace_with(self.write_rows(df.to(schema))[0], schema, batch)

    def replace_with(
        self, folders: list[str], schema: StructType, batch: BatchId | None = None
    ) -> None:
        """Replace the whole table with folders that have already been written."""
        self.commit(
            lambda _: Version(columns=column_types(schema), data=folders), batch
        )

    def replace_days(
        self,
        df: DataFrame,
        day: str,
        batch: BatchId | None = None,
        read_at: Version | None = None,
        ranged_by: Sequence[str] = (),
    ) -> list[Day]:
        """Overwrite the partitions present in `df`, as given by the date expression `day`, and return their days.

        If `df` was derived from this table, `read_at` is the version it was read from. The commit fails if
        another writer has modified the same partitions since that version.
        """
        base_version = read_at or self.version()
        if self.version().holds(batch):
            return []
        df = normalize_column_types(df)
        data_folders, _ = self.write_rows(
            df.to(evolve_schema(base_version.schema, df.schema)), day, ranged_by
        )
        days = [get_partition_day(folder) for folder in data_folders]

        def replace_partitions(latest: Version) -> Version:
            replaced_folders = set(latest.folders_of(days))
            if replaced_folders != set(base_version.folders_of(days)):
                raise CommitFailedError(
                    f"Another writer changed the same days of {self.name}"
                )
            retained_folders = [
                folder for folder in latest.data if folder not in replaced_folders
            ]
            return replace(
                latest,
                columns=column_types(evolve_schema(latest.schema, df.schema)),
                day=day,
                data=retained_folders + data_folders,
            )

        self.commit(replace_partitions, batch)
        return days

    def adopt(
        self,
        path: str | None,
        loads: DataFrame | None,
        load_column: str = "snapshot_id",
    ) -> None:
        """Create the table from existing Parquet files and their load history, either of which may be None.

        The source files are never moved or modified.
        """
        initial_version = Version(
            load_column=load_column,
            history=[] if loads is None else [self.write_history(loads)],
        )
        if path:
            df = self.spark.read.parquet(path)
            normalized_df = normalize_column_types(df)
            data_folders = (
                [HadoopFileSystem(self.spark, path).qualified(path)]
                if normalized_df is df
                else self.write_rows(normalized_df)[0]
            )
            initial_version = replace(
                initial_version,
                columns=column_types(normalized_df.schema),
                data=data_folders,
            )

        def initialize_table(latest: Version) -> Version:
            if latest.number:
                raise CommitFailedError(f"Table {self.name} already exists")
            return initial_version

        self.commit(initialize_table)

    @staticmethod
    def new_folder(kind: str) -> str:
        return f"{kind}/{uuid.uuid4().hex}"

    def path_of(self, folder: str) -> str:
        """Resolve a manifest entry to its full path. Only external (adopted) folders are recorded with a URI scheme."""
        return folder if ":" in folder else f"{self.folder}/{folder}"

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        return read_parquet(
            self.spark, [self.path_of(folder) for folder in folders], schema
        )

    def write_rows(
        self, df: DataFrame, day: str | None = None, ranged_by: Sequence[str] = ()
    ) -> tuple[list[str], int]:
        """Write rows to new folders and count them in the same pass. Readers do not see them until they are committed.

        Pass `ranged_by` to skip the shuffle when `df` is already evenly range-partitioned, with few days per partition.
        It names the columns by which the output files are sorted.
        """
        folder, codec = self.new_folder("data"), None
        if day and ranged_by:
            df = df.withColumn(_DAY_COLUMN, expr(day)).sortWithinPartitions(
                _DAY_COLUMN, *map(quoted, ranged_by)
            )
            # Merges rewrite the same partitions repeatedly, and Snappy cannot compress hexadecimal IDs.
            codec = "zstd"
        elif day:
            # Rebalance so that a small day partition gets one file and a large one is split across tasks.
            df = df.withColumn(_DAY_COLUMN, expr(day)).hint("rebalance", _DAY_COLUMN)
        (row_count,) = write_counted(
            df, self.path_of(folder), ["true"], _DAY_COLUMN if day else None, codec
        )
        if day:
            names = self._files.names(self.path_of(folder))
            return [
                f"{folder}/{name}" for name in names if name.startswith(_DAY_COLUMN)
            ], row_count
        return [folder] if row_count else [], row_count

    def write_history(self, loads: DataFrame) -> str:
        folder = self.new_folder("history")
        loads.to(HISTORY_SCHEMA).write.parquet(self.path_of(folder))
        return folder

    def commit(
        self, update_fn: Callable[[Version], Version], batch: BatchId | None = None
    ) -> None:
        """Publish written folders as a new version. `update_fn` receives the latest version, possibly another writer's."""
        if not self.exists():
            self._before_first_commit()
        self._versions.publish(update_fn, batch)
