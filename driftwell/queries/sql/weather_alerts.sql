WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_ts, latitude, longitude
        ORDER BY fetched_at DESC, temperature_2m DESC, relative_humidity_2m DESC, wind_speed_10m DESC,
            precipitation DESC, surface_pressure DESC, weather_code DESC, timezone DESC) AS rank_no
    FROM {{typed_events}}
    WHERE event_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), assessed AS (
    SELECT *, unnest(['frost', 'strong_wind', 'heavy_rain']) AS alert_kind,
        unnest([temperature_2m, wind_speed_10m, precipitation]) AS reading,
        unnest([temperature_2m < 0, wind_speed_10m >= 40, precipitation >= 5]) IS TRUE AS met
    FROM ranked
)
SELECT event_ts, latitude, longitude, alert_kind, min(fetched_at) FILTER (met) AS first_raised_at,
    max(reading) FILTER (rank_no = 1) AS latest_reading, bool_or(met AND rank_no = 1) AS is_active
FROM assessed
GROUP BY ALL
HAVING bool_or(met)
