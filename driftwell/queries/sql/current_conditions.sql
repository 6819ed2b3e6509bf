WITH revisions AS (
    FROM {{dated_events}} WHERE greatest(event_ts, fetched_at) <= TIMESTAMP '2024-03-05 12:30:00'
)
SELECT latitude, longitude, event_ts,
    temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, surface_pressure, weather_code, fetched_at,
    (epoch_us(TIMESTAMP '2024-03-05 12:30:00') - epoch_us(event_ts)) // 60000000 AS age_minutes
FROM {{newest_revisions}}
QUALIFY event_ts = max(event_ts) OVER (PARTITION BY latitude, longitude)
