"""Streaming queries that ingest forecast responses and uploads, and monitor feed health."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftwell.operators.frames import named_columns
from driftwell.plans.feed import (
    MaintenanceSchedule,
    load_responses,
    load_with_maintenance,
    poll,
)
from driftwell.plans.feed_health import HEALTH_COUNTS, compute_hourly_health
from driftwell.plans.ingest import load_uploads
from driftwell.plans.weather import RAW_TABLE
from driftwell.sources.forecast_payloads import RESPONSES_SCHEMA
from driftwell.sources.forecast_service import ForecastService
from driftwell.sources.uploads import (
    BINARY_FILE_SCHEMA,
    DEFAULT_TABLE,
    UPLOADS_SCHEMA,
    files_as_uploads,
)
from driftwell.streaming.runner import (
    DEFAULT_INTERVAL,
    BatchJob,
    Landing,
    list_batch_files,
    start_foreach_batch,
    start_stream,
)
from driftwell.tables.merge import merge_day_partitions
from driftwell.tables.versions import BatchId
from driftwell.tables.warehouse import DEFAULT_NAMESPACE, Warehouse

HEALTH_TABLE = "audit:feed_health"


def follow_forecasts(
    warehouse: Warehouse,
    landing: Landing,
    table: str = RAW_TABLE,
    upkeep: MaintenanceSchedule | None = None,
) -> StreamingQuery:
    """Append incoming responses to a table. Invalid responses go to the rejects table without blocking the stream.

    If `upkeep` is set, the stream also runs nightly compaction and snapshot expiration on every table.
    """
    return start_stream(
        warehouse.spark,
        landing,
        RESPONSES_SCHEMA,
        _make_batch_loader(warehouse, table, upkeep),
    )


def start_polling_stream(
    warehouse: Warehouse,
    locations: DataFrame,
    service: ForecastService,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
    table: str = RAW_TABLE,
    upkeep: MaintenanceSchedule | None = None,
) -> StreamingQuery:
    """Poll every location on startup and once per interval, loading the responses as `follow_forecasts` does."""
    load_batch = _make_batch_loader(warehouse, table, upkeep)

    def poll_and_load(_: DataFrame, batch_id: BatchId) -> None:
        load_batch(poll(locations, service), batch_id)

    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(rate_stream, poll_and_load, checkpoint, interval)


def start_upload_stream(
    warehouse: Warehouse,
    landing: Landing,
    namespace: str = DEFAULT_NAMESPACE,
    table: str = DEFAULT_TABLE,
) -> StreamingQuery:
    """Load CSV and JSON files from a landing directory into one table, recording a receipt for each file."""

    def load_batch(files: DataFrame, batch_id: BatchId) -> None:
        listing = list_batch_files(files.sparkSession, landing, batch_id)
        load_uploads(
            warehouse,
            files_as_uploads(files, namespace, table, batch_id.stream, listing),
            batch=batch_id,
        )

    return start_stream(
        warehouse.spark,
        landing,
        BINARY_FILE_SCHEMA,
        load_batch,
        file_format="binaryFile",
    )


def follow_uploads(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Load uploads arriving as Parquet rows into their target tables, creating and evolving the tables as needed."""

    def load_batch(uploads: DataFrame, batch_id: BatchId) -> None:
        load_uploads(warehouse, uploads, batch=batch_id)

    return start_stream(warehouse.spark, landing, UPLOADS_SCHEMA, load_batch)


def follow_feed_health(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Aggregate each micro-batch of responses by fetch hour and add the counts to the feed health table."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            *named_columns(**{name: f"sum({name})" for name in HEALTH_COUNTS})
        )

    def merge_batch(responses: DataFrame, batch_id: BatchId) -> None:
        counts = compute_hourly_health(responses)
        merge_day_partitions(
            warehouse.table(HEALTH_TABLE),
            counts,
            ["window_start"],
            sum_counts,
            "date(window_start)",
            batch_id,
        )

    return start_stream(warehouse.spark, landing, RESPONSES_SCHEMA, merge_batch)


def _make_batch_loader(
    warehouse: Warehouse, table: str, upkeep: MaintenanceSchedule | None
) -> BatchJob:
    if upkeep:
        return lambda responses, batch_id: load_with_maintenance(
            warehouse, responses, table, upkeep, batch_id
        )
    return lambda responses, batch_id: load_responses(
        warehouse, responses, table, batch=batch_id
    )
