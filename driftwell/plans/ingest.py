"""Load uploaded files into tables with schema evolution.

Uploads are applied in order of received_at, then upload_id. Parsing, type inference and validation finish before
anything is written, and each table's accepted files are then appended in one write. Every file is logged as a separate
load under its upload_id, timestamped with the later of its received time and the table's latest commit time.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from driftwell.functions.inference import cast_to_type
from driftwell.functions.syntax import literal, struct_of
from driftwell.functions.times import epoch_micros, epoch_millis
from driftwell.operators.evolution import validate_batches, resolve_schemas, with_drift
from driftwell.operators.frames import named_columns
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.session import run_concurrently, materialize
from driftwell.sources.uploads import (
    DEFAULT_TABLE,
    TARGET_TABLE_EXPR,
    cells_to_text,
    files_as_uploads,
    parse_uploads,
    with_inferred_fields,
)
from driftwell.tables.table import Table
from driftwell.tables.versions import LOAD_COLUMN, LOAD_TIME_COLUMN, BatchId
from driftwell.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

RECEIPTS_TABLE = "audit:upload_receipts"
REJECTS_TABLE = "audit:upload_rejects"
RECEIPT_COLUMNS = (
    "upload_id",
    "full_name",
    "status",
    "rows_written",
    "column_names",
    "has_drift",
)
ARRIVAL_ORDER = ("received_at", "upload_id")

_FULL_RECEIPT_COLUMNS = (*RECEIPT_COLUMNS, "file_name", "reason", "drift")
_SUMMARY_COLUMNS = (
    "upload_id",
    "file_name",
    "full_name",
    "arrival",
    "status",
    "problem",
    "row_count",
    "fields",
)
# Parsed files are partitioned by target table, so each table's write scans only its own partition.
_TABLE_DIR_TEMPLATE = "concat('t', md5({}))"


def load_uploads(
    warehouse: Warehouse,
    uploads_df: DataFrame,
    clock: datetime | None = None,
    batch: BatchId | None = None,
) -> DataFrame:
    """Load uploads and return a receipt for each, including its schema drift report.

    The status is loaded, conflict, empty or unparsable. Rejected files and receipts are saved to audit tables, with
    receipts written after the data. An upload_id already loaded into its table is skipped, so an interrupted run is
    safe to retry.
    """
    parsed_df = materialize(
        _parse_and_infer_types(uploads_df).selectExpr(
            *_SUMMARY_COLUMNS,
            f"map_from_entries(transform(columns, column -> (column.name, {cells_to_text('column.cells')}))) AS texts",
            f"{_TABLE_DIR_TEMPLATE.format('full_name')} AS table_folder",
        ),
        partition_by="table_folder",
    )
    schemas = resolve_schemas(
        parsed_df, _get_existing_fields(warehouse, parsed_df, batch)
    )
    validated_df = validate_batches(parsed_df, schemas)
    accepted_df = validated_df.filter("accepted")

    def write_rejects_and_build_receipts() -> DataFrame:
        outcomes_df = materialize(
            _with_outcome(validated_df).select(*_FULL_RECEIPT_COLUMNS, "misfit_columns")
        )
        rejected_df = outcomes_df.filter("status != 'loaded'").select(
            "upload_id", "status", "reason", "misfit_columns"
        )
        _append_audit_rows(
            warehouse.table(REJECTS_TABLE),
            uploads_df.join(broadcast_if_small(rejected_df), "upload_id"),
            clock,
            batch,
        )
        return outcomes_df.select(*_FULL_RECEIPT_COLUMNS)

    def write_accepted_uploads() -> None:
        targets = accepted_df.select("full_name", "table_fields").distinct().collect()
        writes = [
            partial(_append_uploads, warehouse.table(name), fields, accepted_df, batch)
            for name, fields in targets
        ]
        run_concurrently(warehouse.spark, writes)

    receipts_df, _ = run_concurrently(
        warehouse.spark, [write_rejects_and_build_receipts, write_accepted_uploads]
    )
    _append_audit_rows(warehouse.table(RECEIPTS_TABLE), receipts_df, clock, batch)
    return receipts_df


def load_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    namespace: str = DEFAULT_NAMESPACE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Load CSV and JSON files into one table, oldest first, and return their receipts."""
    files_df = warehouse.spark.read.format("binaryFile").load(list(paths))
    return load_uploads(
        warehouse,
        files_as_uploads(files_df, namespace, table, delivery=uuid.uuid4().hex),
    )


def dry_run_uploads(uploads_df: DataFrame) -> DataFrame:
    """Validate uploads as `load_uploads` would for an empty warehouse, without loading them."""
    summary_df = materialize(
        _parse_and_infer_types(uploads_df).select(*_SUMMARY_COLUMNS)
    )
    return validate_batches(summary_df, resolve_schemas(summary_df))


def build_drift_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per upload and column that is new, missing or of a different type."""
    changes_df = with_drift(validated_df).selectExpr(
        "upload_id", "full_name", "inline(drift)"
    )
    return changes_df.select(
        "upload_id",
        "column_name",
        "full_name",
        "change_kind",
        "change_no",
        "old_type",
        "new_type",
    )


def build_reject_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected upload, with the reason and any columns incompatible with the table schema."""
    rejected_df = _with_outcome(validated_df).filter("NOT accepted")
    return rejected_df.select(
        "upload_id", "full_name", "file_name", "status", "reason", "misfit_columns"
    )


def build_column_report(validated_df: DataFrame) -> DataFrame:
    """Return each resulting table column with its type, the upload that added it, and non-null and null counts."""
    non_null_expr = "coalesce(row_count - map_from_arrays(fields.name, fields.null_count)[stored.name], 0)"
    field_columns = named_columns(
        field_id="place + 1",
        column_name="stored.name",
        data_type="stored.type",
        added_by="stored.added.upload_id",
    )
    return (
        validated_df.filter("accepted")
        .selectExpr("*", "posexplode(table_fields) AS (place, stored)")
        .groupBy("full_name", *field_columns)
        .agg(
            *named_columns(
                filled_rows=f"sum({non_null_expr})",
                null_rows=f"sum(row_count - {non_null_expr})",
            )
        )
    )


def find_duplicate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return uploads whose payload duplicates an earlier upload to the same table. Shuffles digests, not payloads."""
    digest_columns = named_columns(
        full_name=TARGET_TABLE_EXPR,
        digest="unhex(sha2(payload, 256))",
        payload_bytes="bigint(octet_length(payload))",
    )
    window = RangePartitionedWindow(
        sample_for_boundaries(uploads_df).select(*ARRIVAL_ORDER, *digest_columns),
        ["full_name", "digest"],
        ARRIVAL_ORDER,
    )
    numbered_df = window.scan(
        uploads_df.select(*ARRIVAL_ORDER, *digest_columns),
        running={
            "copy_no": ("sum", "1"),
            "original": ("min", struct_of(ARRIVAL_ORDER)),
        },
    )
    return numbered_df.filter("copy_no > 1").selectExpr(
        "upload_id",
        "full_name",
        "original.upload_id AS first_upload_id",
        "copy_no",
        "payload_bytes",
    )


def _parse_and_infer_types(uploads_df: DataFrame) -> DataFrame:
    return with_inferred_fields(parse_uploads(uploads_df)).selectExpr(
        "*", f"{struct_of(ARRIVAL_ORDER)} AS arrival"
    )


def _get_existing_fields(
    warehouse: Warehouse, parsed_df: DataFrame, batch: BatchId | None
) -> dict[str, list[Mapping]]:
    """Return each target table's existing fields, resolved so that a retry produces the same receipts."""
    if not warehouse.namespaces():
        return {}
    targets = parsed_df.select("full_name").distinct().collect()
    versions = {
        name: warehouse.table(name).version(before=batch) for (name,) in targets
    }
    added_by_ids = (
        set()
        if batch
        else {
            load_id
            for version in versions.values()
            for load_id in version.added_by.values()
        }
    )
    replayed_arrivals = (
        parsed_df.filter(parsed_df.upload_id.isin(*added_by_ids))
        .select("arrival.*")
        .collect()
    )
    arrivals_by_id = {
        arrival.upload_id: arrival.asDict() for arrival in replayed_arrivals
    }
    return {
        table_name: [
            {
                "name": name,
                "type": "reserved" if name == version.load_column else data_type,
                "added": arrivals_by_id.get(version.added_by.get(name)),
            }
            for name, data_type in version.columns.items()
        ]
        for table_name, version in versions.items()
    }


def _append_audit_rows(
    table: Table, df: DataFrame, clock: datetime | None, batch: BatchId | None
) -> None:
    """Append audit rows idempotently, skipping existing upload_ids. Streaming writes are deduplicated by batch ID."""
    if batch is None and table.exists():
        df = df.join(table.read(), "upload_id", "left_anti")
    table.append(df, clock=clock, batch=batch)


def _with_outcome(validated_df: DataFrame) -> DataFrame:
    outcome_columns = named_columns(
        status="CASE WHEN accepted THEN 'loaded' WHEN validity = 'ok' THEN 'conflict' ELSE validity END",
        rows_written="IF(accepted, row_count, 0)",
        column_names="array_join(fields.name, ',')",
        has_drift="array_size(drift) > 0",
        reason="IF(accepted, NULL, coalesce(problem, IF(size(misfits) > 0, 'misfit_columns', 'clashing_names')))",
        misfit_columns="nullif(array_join(misfits, ','), '')",
    )
    return (
        with_drift(validated_df)
        .withColumnRenamed("status", "validity")
        .select("*", *outcome_columns)
    )


def _append_uploads(
    table: Table, fields: Sequence[Row], accepted: DataFrame, batch: BatchId | None
) -> None:
    """Explode the table's accepted files into typed rows, matching columns by name, and append them."""
    name_literal = literal(table.name)
    files_df = accepted.filter(
        f"table_folder = {_TABLE_DIR_TEMPLATE.format(name_literal)} AND full_name = {name_literal}"
    )
    commit_time = expr(epoch_millis("arrival.received_at"))
    if table.exists():
        commit_time = greatest(
            commit_time, lit(table.history().agg(F.max("timestamp_ms")).first()[0])
        )
        if batch is None:
            committed_ids_df = table.history(with_expired=True).selectExpr(
                "snapshot_id AS upload_id"
            )
            replayed_ids_df = materialize(
                committed_ids_df.join(files_df, "upload_id", "left_semi")
            )
            files_df = files_df.join(
                broadcast_if_small(replayed_ids_df), "upload_id", "left_anti"
            )
    files_df = files_df.withColumn("timestamp_ms", commit_time)

    column_types = {
        field.name: field.type for field in fields if field.type != "reserved"
    }
    array_exprs = ", ".join(
        f"coalesce(texts[{literal(column)}], array())" for column in column_types
    )
    typed_df = files_df.selectExpr(
        "upload_id", "timestamp_ms", f"inline(arrays_zip({array_exprs}))"
    ).selectExpr(
        *(
            cast_to_type(f"`{i}`", data_type)
            for i, data_type in enumerate(column_types.values())
        ),
        "upload_id",
        "timestamp_ms",
    )
    received_expr = epoch_micros("arrival.received_at")
    loads_df = files_df.select(
        "timestamp_ms",
        *named_columns(snapshot_id="upload_id", received_us=received_expr),
    ).hint("rebalance")
    added_by = {field.name: field.added.upload_id for field in fields if field.added}
    table.append_loads(
        typed_df.toDF(*column_types, LOAD_COLUMN, LOAD_TIME_COLUMN),
        loads_df,
        added_by,
        batch=batch,
    )
