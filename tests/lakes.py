"""Helpers for building test data lakes and querying them through DuckDB views."""

from functools import cache
from pathlib import Path

import duckdb

# Queries that generate synthetic edge-case rows, keyed by the table they are appended to.
_EDGE_CASE_SQL = {
    "weather_events": """
        WITH picked AS (SELECT *, hash(event_time, latitude, fetched_at) % 120 AS lot FROM weather_events),
        changed AS (
            SELECT * EXCLUDE (lot) REPLACE (
                CASE lot WHEN 0 THEN NULL WHEN 1 THEN event_time || ':30.250' WHEN 2 THEN ' ' || event_time || '-03:30 '
                    WHEN 3 THEN event_time[:10] WHEN 4 THEN '2024-02-30T01:00' ELSE event_time END AS event_time,
                CASE lot WHEN 5 THEN NULL WHEN 6 THEN 'nan' WHEN 7 THEN temperature_2m + 1
                    ELSE temperature_2m END AS temperature_2m,
                CASE lot WHEN 8 THEN NULL WHEN 9 THEN '-inf' WHEN 10 THEN 7.5 ELSE precipitation END AS precipitation,
                CASE lot WHEN 11 THEN NULL WHEN 12 THEN 'inf' WHEN 13 THEN '-0.0' WHEN 14 THEN 0
                    ELSE latitude END AS latitude,
                CASE lot WHEN 15 THEN 'nan' WHEN 16 THEN -0.000012 ELSE longitude END AS longitude,
                CASE lot WHEN 17 THEN NULL WHEN 18 THEN 'Ürümqi' ELSE timezone END AS timezone,
                CASE lot WHEN 19 THEN NULL WHEN 20 THEN '2024-03-10T02:30:00.1234567' ELSE fetched_at END AS fetched_at,
                CASE lot WHEN 21 THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m)
            FROM picked WHERE lot < 26
        ),
        -- One slot that holds a third of all rows, many of them copies.
        crowded AS (
            SELECT * REPLACE (
                '2024-03-01T12:00' AS event_time,
                (SELECT min(site).latitude FROM sensor_data WHERE site.longitude IS NOT NULL) AS latitude,
                (SELECT min(site).longitude FROM sensor_data WHERE site.longitude IS NOT NULL) AS longitude)
            FROM weather_events WHERE hash(event_time, fetched_at) % 4 = 0
        )
        FROM changed UNION ALL FROM crowded UNION ALL FROM crowded""",
    "sensor_data": """
        SELECT * REPLACE (
            CASE WHEN hash(sent_ns) % 7 > 0 THEN ts END AS ts,
            CASE WHEN hash(sent_ns) % 11 > 0 THEN site END AS site,
            CASE WHEN hash(sent_ns) % 13 > 0 THEN device_id END AS device_id)
        FROM sensor_data""",
    "forecast_responses": """
        SELECT * EXCLUDE (fault) REPLACE (
            fetch_id + fault * 1000000 AS fetch_id,
            fetched_at + to_minutes(fault // 2) AS fetched_at,
            CASE fault WHEN 1 THEN NULL WHEN 2 THEN 503 ELSE http_status END AS http_status,
            CASE fault WHEN 3 THEN payload[:200] WHEN 4 THEN replace(payload, '"hourly"', '"Hourly"')
                WHEN 5 THEN replace(payload, '2024-03-1', '2024-03-0') ELSE payload END AS payload)
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fault FROM forecast_responses)
        WHERE hash(fetch_id, fault) % 3 = 0""",
    "catalog_tables": "SELECT unnest(['plain', 'a.b.c']), TIMESTAMP '2024-01-01'",
}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def write_edge_case_lake(source_dir: str, output_dir: Path) -> str:
    """Copy a lake, adding nulls, NaNs, duplicates, ties, timestamps not aligned to the hour and one skewed key."""
    return _copy_lake(
        source_dir,
        output_dir,
        lambda name: (
            f" UNION ALL ({_EDGE_CASE_SQL[name]})" if name in _EDGE_CASE_SQL else ""
        ),
    )


def write_empty_lake(source_dir: str, output_dir: Path) -> str:
    """Write a lake with the same tables and schemas as the source, but no rows."""
    return _copy_lake(source_dir, output_dir, lambda name: " LIMIT 0")


def _copy_lake(source_dir: str, output_dir: Path, sql_suffix_fn) -> str:
    for path in Path(source_dir).glob("*.parquet"):
        connect(source_dir).sql(
            f"FROM {path.stem}{sql_suffix_fn(path.stem)}"
        ).write_parquet(str(output_dir / path.name))
    return str(output_dir)
