WITH old_state AS (
    WITH revisions AS (FROM {{committed_events}} WHERE timestamp_ms <= epoch_ms(TIMESTAMP '2024-03-01 12:00:00'))
    FROM {{newest_revisions}}
), new_state AS (
    WITH revisions AS (FROM {{committed_events}} WHERE timestamp_ms <= epoch_ms(TIMESTAMP '2024-03-08 12:00:00'))
    FROM {{newest_revisions}}
)
SELECT event_ts, latitude, longitude, CASE WHEN o.event_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    n.temperature_2m, n.relative_humidity_2m, n.wind_speed_10m, n.precipitation, n.surface_pressure, n.weather_code,
    n.fetched_at, o.fetched_at AS old_fetched_at,
    CASE WHEN o.event_id IS NOT NULL THEN
        (o.temperature_2m IS DISTINCT FROM n.temperature_2m)::INT
        + (o.relative_humidity_2m IS DISTINCT FROM n.relative_humidity_2m)::INT
        + (o.wind_speed_10m IS DISTINCT FROM n.wind_speed_10m)::INT
        + (o.precipitation IS DISTINCT FROM n.precipitation)::INT
        + (o.surface_pressure IS DISTINCT FROM n.surface_pressure)::INT
        + (o.weather_code IS DISTINCT FROM n.weather_code)::INT
    END AS changed_metrics
FROM new_state AS n LEFT JOIN old_state AS o USING (event_ts, latitude, longitude)
WHERE n.event_id IS NOT NULL AND changed_metrics IS DISTINCT FROM 0
