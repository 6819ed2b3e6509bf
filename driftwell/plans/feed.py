"""Forecast feed ingestion: poll locations, load the responses, and run the pipeline through to daily aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from driftwell.functions.syntax import literal
from driftwell.functions.times import (
    timestamp_literal,
    timestamp_millis,
    epoch_millis,
    utc_clock,
)
from driftwell.operators.frames import named_columns, report_frame
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.plans.further_variables import (
    ExtraVariableMapping,
    get_unmapped_values,
    map_extra_variables,
)
from driftwell.plans.models import DAILY_TABLE, build_and_check_models
from driftwell.plans.weather import RAW_TABLE
from driftwell.session import (
    run_concurrently,
    materialize,
    scratch_scope,
    stored_briefly,
)
from driftwell.sources.forecast_payloads import explode_hourly_rows, parse_responses
from driftwell.sources.forecast_service import ForecastService, build_requests
from driftwell.tables.history import RETENTION_DAYS
from driftwell.tables.maintenance import compact, expire_loads, run_maintenance
from driftwell.tables.table import AppendResult, Table
from driftwell.tables.versions import LOAD_COLUMN, LOAD_TIME_COLUMN, BatchId
from driftwell.tables.warehouse import Warehouse

UNMAPPED_VALUES_TABLE = "audit:forecast_leftovers"
REJECTS_TABLE = "audit:forecast_rejects"
REJECT_COLUMNS = ("fetch_id", "location_id", "fetched_at", "http_status", "reason")
NIGHTLY_REPORT_SCHEMA = "run_at timestamp_ntz, loads_added long, loads_expired long, loads_kept long, table_rows long"

_DAY_MS = 86_400_000
_NIGHTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MaintenanceSchedule:
    """A feed's nightly maintenance at `hour` UTC. Without an initial `clock`, the first response sets it."""

    retention_days: float = RETENTION_DAYS
    hour: int = 2
    clock: datetime | None = None


def poll(
    locations: DataFrame, service: ForecastService, clock: datetime | None = None
) -> DataFrame:
    """Send one request per location to the forecast service and return the responses."""
    return service.answer(build_requests(locations), utc_clock(clock))


def build_poll_report(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per polled location with its outcome: ok, failed or no_answer."""
    return (
        locations.select("location_id")
        .join(parse_responses(responses), "location_id", "left")
        .selectExpr(
            "location_id",
            "fetch_id",
            "CASE WHEN fetch_id IS NULL THEN 'no_answer' WHEN reason IS NULL THEN 'ok' ELSE 'failed' END AS outcome",
            "coalesce(hour_count, 0) AS hour_count",
            "grid_latitude",
            "grid_longitude",
        )
    )


def record_rejects(
    warehouse: Warehouse, parsed: DataFrame, batch: BatchId | None = None
) -> AppendResult:
    """Append invalid parsed responses, with their payloads, to the rejects table."""
    rejects = parsed.filter("reason IS NOT NULL").select(
        *REJECT_COLUMNS, "error_text", "payload"
    )
    return warehouse.table(REJECTS_TABLE).append(rejects, batch=batch)


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    table: str = RAW_TABLE,
    clock: datetime | None = None,
    batch: BatchId | None = None,
) -> AppendResult:
    """Append the hourly rows of all valid responses to the raw table as one load, and record the rejects."""
    raw_table = warehouse.table(table)
    with stored_briefly(_parse_for_load(responses)) as parsed:

        def append_hourly_rows() -> AppendResult:
            mapping = _resolve_extra_variables(warehouse, parsed, raw_table, batch)
            return raw_table.append(
                explode_hourly_rows(parsed, mapping.columns), clock=clock, batch=batch
            )

        return run_concurrently(
            warehouse.spark,
            [append_hourly_rows, lambda: record_rejects(warehouse, parsed, batch)],
        )[0]


def load_with_maintenance(
    warehouse: Warehouse,
    responses: DataFrame,
    table: str,
    upkeep: MaintenanceSchedule,
    batch: BatchId,
) -> None:
    """Load a micro-batch of responses, running warehouse maintenance whenever the feed clock passes the scheduled hour.

    The clock is the running maximum of fetched_at, ordered by fetch_id. Each valid response is one load, identified
    by its fetch_id and timestamped by the clock. One job runs both steps in turn, so the tables have a single writer.
    """
    target = warehouse.table(table)
    clock_table = warehouse.table(f"audit:clock_of_{table.replace('.', '_')}")
    if clock_table.version().holds(batch):
        return
    clock = (
        clock_table.read().first().clock_ms
        if clock_table.exists()
        else upkeep.clock and timestamp_millis(upkeep.clock)
    )
    hour_ms = upkeep.hour * _DAY_MS // 24
    with scratch_scope():
        timestamped = materialize(
            _with_feed_clock(responses, clock, hour_ms), partition_by="night_ms"
        )
        _, mapping, nights = run_concurrently(
            warehouse.spark,
            [
                lambda: record_rejects(warehouse, timestamped, batch),
                lambda: _resolve_extra_variables(
                    warehouse, timestamped, target, _sub_batch_id(batch, 0)
                ),
                lambda: sorted(
                    timestamped.groupBy("night_ms").max("clock_ms").collect()
                ),
            ],
        )
        for night_index, (night_ms, max_clock_ms) in enumerate(nights):
            if not target.version().holds(
                sub_batch := _sub_batch_id(batch, night_index)
            ):
                if clock is not None and clock < night_ms:
                    run_maintenance(
                        warehouse,
                        datetime(1970, 1, 1) + timedelta(milliseconds=night_ms),
                        upkeep.retention_days,
                    )
                _append_as_separate_loads(
                    target,
                    timestamped.filter(f"night_ms = {night_ms}"),
                    mapping,
                    "fetch_id",
                    "clock_ms",
                    sub_batch,
                )
            clock = max_clock_ms
    clock_table.overwrite(
        report_frame(warehouse.spark, [{"clock_ms": clock}], "clock_ms long"), batch
    )


def run_daily_pipeline(
    warehouse: Warehouse, responses: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Load responses, rebuild and check the models over the whole raw table, and return the daily table."""
    load_responses(warehouse, responses, clock=clock)
    build_and_check_models(warehouse, warehouse.table(RAW_TABLE).read())
    return warehouse.table(DAILY_TABLE).read()


def process_backlog(
    warehouse: Warehouse,
    responses: DataFrame,
    maintenance_times: Sequence[datetime],
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Load a backlog of responses interleaved with nightly maintenance, and return one report row per run.

    Each valid response is one load, committed at its fetch time. At each of the `maintenance_times`, all earlier
    responses are loaded, the raw table is compacted and old loads are expired. Later responses are loaded at the end.
    """
    raw_table = warehouse.table(RAW_TABLE)
    maintenance_times = sorted(map(utc_clock, maintenance_times))
    period_expr = " + ".join(
        [
            "0",
            *(
                f"int(fetched_at >= {timestamp_literal(run_at)})"
                for run_at in maintenance_times
            ),
        ]
    )
    parsed = materialize(
        _parse_for_load(responses).selectExpr("*", f"{period_expr} AS period"),
        partition_by="period",
    )
    valid_df = parsed.filter("reason IS NULL")
    _, mapping, loads_per_period = run_concurrently(
        warehouse.spark,
        [
            lambda: record_rejects(warehouse, parsed),
            lambda: _resolve_extra_variables(warehouse, valid_df, raw_table),
            lambda: dict(valid_df.groupBy("period").count().collect()),
        ],
    )
    load_id = f"shiftrightunsigned(xxhash64({raw_table.version().number}, fetch_id), 1)"

    def load_period(period: int) -> int:
        if period in loads_per_period or not raw_table.exists():
            _append_as_separate_loads(
                raw_table,
                valid_df.filter(f"period = {period}"),
                mapping,
                load_id,
                epoch_millis("fetched_at"),
            )
        return loads_per_period.get(period, 0)

    report = []
    for period, run_at in enumerate(maintenance_times):
        loads_added = load_period(period)
        compact(raw_table)
        expiry = expire_loads(raw_table, run_at, retention_days)
        report.append(
            {
                "run_at": run_at.isoformat(),
                "loads_added": loads_added,
                "loads_expired": expiry.expired,
                "loads_kept": expiry.kept,
                "table_rows": raw_table.read().count(),
            }
        )
    load_period(len(maintenance_times))
    return report_frame(warehouse.spark, report, NIGHTLY_REPORT_SCHEMA)


def _parse_for_load(responses: DataFrame) -> DataFrame:
    """Parse responses, keeping the raw payload only for rejects."""
    parsed = parse_responses(responses).withColumnRenamed("payload", "text")
    return parsed.selectExpr(
        "* EXCEPT (text)", "IF(reason IS NULL, NULL, text) AS payload"
    )


def _with_feed_clock(
    responses: DataFrame, start_ms: int | None, hour_ms: int
) -> DataFrame:
    """Parse responses, adding the feed clock after each (`clock_ms`) and its latest maintenance time (`night_ms`)."""
    responses = responses.selectExpr("*", "0 AS feed")
    start_literal = "NULL" if start_ms is None else f"{start_ms}L"
    clock_agg = {
        "clock_ms": ("max", f"greatest({epoch_millis('fetched_at')}, {start_literal})")
    }
    timestamped = RangePartitionedWindow(
        sample_for_boundaries(responses), ["feed"], ["fetch_id"]
    ).scan(_parse_for_load(responses), running=clock_agg)
    return timestamped.select(
        "*",
        *named_columns(night_ms=f"clock_ms - pmod(clock_ms - {hour_ms}, {_DAY_MS})"),
    )


def _sub_batch_id(batch: BatchId, night_index: int) -> BatchId:
    """Return the ID for one night of a batch. Each night commits separately, so a replay needs it to resume."""
    return BatchId(
        f"{batch.stream} by night", batch.number * _NIGHTS_PER_BATCH + night_index
    )


def _append_as_separate_loads(
    table: Table,
    parsed: DataFrame,
    mapping: ExtraVariableMapping,
    load_id: str,
    time_ms: str,
    batch: BatchId | None = None,
) -> None:
    """Append each valid response as a separate load. `load_id` and `time_ms` are SQL expressions over the response."""
    hourly = explode_hourly_rows(
        parsed, mapping.columns, **{LOAD_COLUMN: load_id, LOAD_TIME_COLUMN: time_ms}
    )
    loads = parsed.filter("reason IS NULL").select(
        *named_columns(snapshot_id=load_id, timestamp_ms=time_ms)
    )
    table.append_loads(hourly, loads, batch=batch)


def _resolve_extra_variables(
    warehouse: Warehouse, parsed: DataFrame, table: Table, batch: BatchId | None = None
) -> ExtraVariableMapping:
    """Map extra variables to columns, and append any unmapped values to the audit table."""
    mapping = map_extra_variables(parsed, table.version(before=batch))
    if mapping.has_leftovers:
        unmapped_df = get_unmapped_values(parsed, mapping).selectExpr(
            f"{literal(table.name)} AS full_name", "*"
        )
        warehouse.table(UNMAPPED_VALUES_TABLE).append(unmapped_df, batch=batch)
    return mapping
