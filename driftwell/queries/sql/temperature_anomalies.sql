WITH centred AS (
    SELECT event_ts, latitude, longitude, temperature_2m,
        median(temperature_2m) OVER (PARTITION BY latitude, longitude, hour(event_ts)) AS usual_temperature
    FROM {{located_hours}}
    WHERE temperature_2m IS NOT NULL
)
SELECT *,
    median(abs(temperature_2m - usual_temperature)) OVER (PARTITION BY latitude, longitude, hour(event_ts))
        AS usual_deviation,
    (temperature_2m - usual_temperature) / greatest(usual_deviation, 0.1) AS anomaly_score
FROM centred
