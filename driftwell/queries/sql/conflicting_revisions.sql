SELECT event_ts, latitude, longitude, fetched_at,
    count(DISTINCT (temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation,
        surface_pressure, weather_code)) AS variant_count,
    count(*) AS record_count,
    fetched_at = max(fetched_at) OVER (PARTITION BY event_ts, latitude, longitude) AS is_latest
FROM {{dated_events}}
GROUP BY event_ts, latitude, longitude, fetched_at
QUALIFY variant_count > 1
