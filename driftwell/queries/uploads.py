"""Queries for uploaded CSV and JSON files: validation, parsing, schema inference, schema drift and ingestion."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from driftwell.operators.frames import empty_frame
from driftwell.operators.schemas import build_schema
from driftwell.plans import ingest, upload_insights
from driftwell.queries.tables import MAINTENANCE_CLOCK
from driftwell.session import run_concurrently
from driftwell.sources import uploads
from driftwell.sources.dataset import read_dataset
from driftwell.tables.history import describe_snapshots
from driftwell.tables.maintenance import run_maintenance
from driftwell.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

# Columns that downstream consumers of the default table depend on.
EVENT_COLUMNS = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "amount": "double",
    "event_time": "string",
    "currency": "string",
    "is_test": "boolean",
}
SNAPSHOT_COLUMNS = {
    "full_name": "string",
    **dict.fromkeys(
        [
            "load_no",
            "upload_id",
            "snapshot_id",
            "timestamp_ms",
            "row_count",
            "filled_cells",
        ],
        "long",
    ),
    "column_names": "string",
}


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's format and shape, and whether it can be loaded."""
    return uploads.build_validation_report(
        uploads.parse_uploads(_read_uploads(spark, data_dir))
    )


def parse_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV uploads into one row per cell."""
    return uploads.explode_csv_cells(_read_uploads(spark, data_dir))


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded JSON arrays of records into one row per cell."""
    return uploads.explode_json_record_cells(_read_uploads(spark, data_dir))


def parse_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all column-oriented JSON uploads into one row per cell."""
    return uploads.explode_json_column_cells(_read_uploads(spark, data_dir))


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema, including column order and types."""
    return uploads.build_schema_report(
        uploads.parse_uploads(_read_uploads(spark, data_dir))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's added columns, missing columns and type changes relative to its target table."""
    return ingest.build_drift_report(
        ingest.dry_run_uploads(_read_uploads(spark, data_dir))
    )


def evolve_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's evolved schema after all uploads."""
    return ingest.build_column_report(
        ingest.dry_run_uploads(_read_uploads(spark, data_dir))
    )


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reason for each rejected file so that the uploader can fix it."""
    return ingest.build_reject_report(
        ingest.dry_run_uploads(_read_uploads(spark, data_dir))
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into an empty warehouse and return the stored ingestion receipts."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_uploads(warehouse, _read_uploads(spark, data_dir))
    return warehouse.table(ingest.RECEIPTS_TABLE).read().select(*ingest.RECEIPT_COLUMNS)


def read_evolved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default table's uploads and return its rows, each with its source upload ID.

    Event columns that are missing from the table or have an unexpected type are returned as null.
    """
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table(f"{DEFAULT_NAMESPACE}.{uploads.DEFAULT_TABLE}")
    ingest.load_uploads(
        warehouse,
        _read_uploads(spark, data_dir).filter(
            f"{uploads.TARGET_TABLE_EXPR} = '{table.name}'"
        ),
    )
    version = table.version()
    compatible_columns = [
        name
        for name, stored_type in version.columns.items()
        if EVENT_COLUMNS.get(name)
        == ("double" if stored_type == "long" else stored_type)
    ]
    events_df = table.read_folders(version.data, version.stored_schema)
    events_df = events_df.selectExpr(
        f"{version.load_column} AS upload_id", *compatible_columns
    )
    return events_df.to(build_schema({"upload_id": "long", **EVENT_COLUMNS}.items()))


def upload_time_travel(
    spark: SparkSession, data_dir: str, clock: datetime = MAINTENANCE_CLOCK
) -> DataFrame:
    """Return each loaded table's size and columns as of every snapshot retained after nightly maintenance."""
    warehouse = Warehouse.temporary(spark)
    ingest.load_uploads(warehouse, _read_uploads(spark, data_dir))
    run_maintenance(warehouse, clock)
    tables = [
        table
        for namespace in warehouse.namespaces()
        for table in warehouse.tables(namespace)
    ]
    snapshot_dfs = run_concurrently(
        spark, [partial(describe_snapshots, table) for table in tables]
    )
    schema = build_schema(SNAPSHOT_COLUMNS.items())
    report_dfs = (
        df.selectExpr("*", "snapshot_id AS upload_id", "total_rows AS row_count")
        for df in snapshot_dfs
    )
    return reduce(
        DataFrame.union,
        (df.to(schema) for df in report_dfs),
        empty_frame(spark, schema),
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were uploaded to the same table more than once."""
    return ingest.find_duplicate_uploads(_read_uploads(spark, data_dir))


def detect_unusual_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file for anomalies in size, nulls or values relative to its table's baseline."""
    return upload_insights.score_upload_anomalies(
        upload_insights.profile_uploads(_read_uploads(spark, data_dir))
    )


def suggest_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added columns that are likely renames of existing columns."""
    return upload_insights.suggest_renames(
        upload_insights.profile_uploads(_read_uploads(spark, data_dir))
    )


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "uploads")
