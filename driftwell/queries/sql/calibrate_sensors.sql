WITH pairs AS (
    SELECT device_id, temperature_2m AS x, temp_c::DOUBLE AS y
    FROM (SELECT DISTINCT device_id, ts, temp_c, site FROM sensor_data)
    JOIN {{weather_staging}}
        ON latitude = site.latitude AND longitude = site.longitude AND event_ts = date_trunc('hour', ts)
    WHERE device_id IS NOT NULL AND x BETWEEN -90 AND 60 AND y BETWEEN -90 AND 60
), lines AS (
    SELECT device_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY device_id
    HAVING count(DISTINCT x) > 1
)
SELECT device_id, count(*) AS pair_count, slope, intercept, sqrt(avg((y - slope * x - intercept) ^ 2)) AS residual_rms
FROM pairs LEFT JOIN lines USING (device_id)
GROUP BY ALL
