WITH compared AS (
    SELECT *, (temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, surface_pressure, weather_code)
            AS metrics,
        metrics IS DISTINCT FROM lag(metrics) OVER (PARTITION BY event_ts, latitude, longitude ORDER BY fetched_at)
            AS changed
    FROM {{distinct_revisions}}
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER fetches AS version_no, lead(fetched_at) OVER fetches AS next_fetch
    FROM compared
    WINDOW fetches AS (PARTITION BY event_ts, latitude, longitude ORDER BY fetched_at)
)
SELECT event_ts, latitude, longitude, version_no,
    temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, surface_pressure, weather_code,
    min(fetched_at) AS valid_from, last(next_fetch ORDER BY fetched_at) AS valid_to, count(*) AS revision_count
FROM numbered
GROUP BY ALL
