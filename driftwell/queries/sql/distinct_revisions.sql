-- One row per slot and fetch time, chosen by the tie rule.
FROM {{dated_events}}
QUALIFY row_number() OVER (
    PARTITION BY event_ts, latitude, longitude, fetched_at
    ORDER BY temperature_2m DESC, relative_humidity_2m DESC, wind_speed_10m DESC,
        precipitation DESC, surface_pressure DESC, weather_code DESC, timezone DESC) = 1
