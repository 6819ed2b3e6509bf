"""Weather alerts that track the latest revision of each forecast hour.

Revisions can arrive out of order: one that triggers a rule may follow a newer one that does not. A state table
therefore stores the latest revision of every slot, alerted or not, and the alerts table is derived from it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from driftwell.functions.syntax import struct_of
from driftwell.operators.frames import named_columns
from driftwell.operators.latest import group_by_key
from driftwell.plans.weather import (
    REVISION_ORDER,
    SLOT_KEY,
    all_not_null,
    cast_raw_rows,
)
from driftwell.tables.merge import merge_day_partitions
from driftwell.tables.versions import BatchId
from driftwell.tables.warehouse import Warehouse

ALERT_STATE_TABLE = "staging.alert_watch"
ALERTS_TABLE = "marts.weather_alerts"

_EVENT_DATE_EXPR = "date(event_ts)"


class AlertRule(NamedTuple):
    """A metric and the SQL comparison that triggers an alert on it."""

    metric: str
    condition: str


ALERT_RULES = {
    "frost": AlertRule("temperature_2m", "< 0"),
    "strong_wind": AlertRule("wind_speed_10m", ">= 40"),
    "heavy_rain": AlertRule("precipitation", ">= 5"),
}


def update_alerts(
    warehouse: Warehouse, raw_df: DataFrame, batch: BatchId | None = None
) -> None:
    """Merge raw rows into the alert state and rewrite the affected days' alerts. Rows may be unordered or duplicated."""
    state_table = warehouse.table(ALERT_STATE_TABLE)
    affected_days = merge_day_partitions(
        state_table,
        _merge_alert_state(_to_alert_state(raw_df)),
        SLOT_KEY,
        _merge_alert_state,
        _EVENT_DATE_EXPR,
        batch,
    )
    warehouse.table(ALERTS_TABLE).replace_days(
        _build_alerts(state_table.read(affected_days)), _EVENT_DATE_EXPR, batch
    )


def _to_alert_state(raw_df: DataFrame) -> DataFrame:
    """Evaluate the alert rules and return one state row per revision."""
    rule_exprs = {}
    for kind, rule in ALERT_RULES.items():
        rule_exprs[f"{kind}_met"] = f"{rule.metric} {rule.condition}"
        rule_exprs[f"{kind}_since"] = (
            f"IF({rule.metric} {rule.condition}, fetched_at, NULL)"
        )
    return (
        cast_raw_rows(raw_df)
        .filter(all_not_null(SLOT_KEY))
        .select(*SLOT_KEY, *REVISION_ORDER, *named_columns(**rule_exprs))
    )


def _merge_alert_state(watched: DataFrame) -> DataFrame:
    """Aggregate to one state row per slot: its latest revision, and whether and when each rule first triggered."""
    rule_aggs = {}
    for kind in ALERT_RULES:
        rule_aggs[f"{kind}_met"] = f"bool_or({kind}_met)"
        rule_aggs[f"{kind}_since"] = f"min({kind}_since)"
    slots = group_by_key(watched, SLOT_KEY).agg(
        *named_columns(newest=f"max({struct_of(REVISION_ORDER)})", **rule_aggs)
    )
    return slots.select(*SLOT_KEY, "newest.*", *rule_aggs)


def _build_alerts(watched: DataFrame) -> DataFrame:
    rule_structs = ", ".join(
        f"""struct({kind}_met AS met, '{kind}' AS alert_kind, {kind}_since AS first_raised_at,
            {rule.metric} AS latest_reading, coalesce({rule.metric} {rule.condition}, false) AS is_active)"""
        for kind, rule in ALERT_RULES.items()
    )
    return (
        watched.selectExpr(*SLOT_KEY, f"inline(array({rule_structs}))")
        .filter("met")
        .drop("met")
    )
