"""Retract invalid loads from the raw table, making the revisions they superseded current again."""

from pyspark.sql import DataFrame

from driftwell.operators.frames import named_columns
from driftwell.operators.placement import broadcast_if_small
from driftwell.plans.models import DAILY_TABLE, build_and_check_models
from driftwell.plans.quality import with_reject_reason
from driftwell.plans.weather import DAY_KEY, RAW_TABLE, cast_raw_rows
from driftwell.session import stored_briefly
from driftwell.tables.history import filter_rows_by_loads
from driftwell.tables.maintenance import remove_loads
from driftwell.tables.versions import LOAD_COLUMN
from driftwell.tables.warehouse import Warehouse

RETRACTED_TABLE = "audit:retracted_weather_events"


def find_invalid_loads(warehouse: Warehouse) -> DataFrame:
    """Return the snapshot_id of each raw table load containing a row that would fail a not-null check."""
    validated_df = with_reject_reason(warehouse.table(RAW_TABLE).read(with_load=True))
    return (
        validated_df.filter("reason IS NOT NULL")
        .select(*named_columns(snapshot_id=LOAD_COLUMN))
        .distinct()
    )


def retract_loads(warehouse: Warehouse, loads_df: DataFrame) -> DataFrame:
    """Move the rows of the given loads (by snapshot_id) to a quarantine table, then rebuild and check the models.

    Returns the check results. Rows are quarantined before they are deleted, and each load is quarantined only once,
    so an interrupted run is safe to retry.
    """
    raw_table = warehouse.table(RAW_TABLE)
    retracted_table = warehouse.table(RETRACTED_TABLE)
    with stored_briefly(loads_df.select("snapshot_id")) as materialized_df:
        load_ids_df = broadcast_if_small(materialized_df)
        df = raw_table.read(with_load=True).withColumnRenamed(
            LOAD_COLUMN, "retracted_load"
        )
        df = filter_rows_by_loads(df, load_ids_df, "retracted_load")
        if retracted_table.exists():
            df = df.join(
                retracted_table.read().select("retracted_load").distinct(),
                "retracted_load",
                "left_anti",
            )
        retracted_table.append(df)
        remove_loads(raw_table, load_ids_df)
    return build_and_check_models(warehouse, raw_table.read())


def get_daily_with_retractions(warehouse: Warehouse) -> DataFrame:
    """Return the daily table with a `retracted_rows` count per day and location."""
    retracted_df = cast_raw_rows(warehouse.table(RETRACTED_TABLE).read()).selectExpr(
        "*", "date(event_ts) AS event_date"
    )
    daily_df = warehouse.table(DAILY_TABLE).read()
    joined_df = daily_df.join(
        retracted_df.groupBy(*DAY_KEY).count(), list(DAY_KEY), "left"
    )
    return joined_df.select(
        *daily_df.columns, *named_columns(retracted_rows="coalesce(count, 0)")
    )
