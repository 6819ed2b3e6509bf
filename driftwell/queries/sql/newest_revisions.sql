-- The highest-ranking row of each slot in `revisions`. Nulls sort last.
SELECT event_ts, temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, surface_pressure, weather_code,
    latitude, longitude, timezone, fetched_at, event_id, event_date
FROM {{identified_rows}}
QUALIFY row_number() OVER (
    PARTITION BY event_ts, latitude, longitude
    ORDER BY fetched_at DESC, temperature_2m DESC, relative_humidity_2m DESC, wind_speed_10m DESC,
        precipitation DESC, surface_pressure DESC, weather_code DESC, timezone DESC) = 1
