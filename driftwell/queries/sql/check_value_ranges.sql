WITH readings AS (
    SELECT event_date, unnest([
        {'metric': 'temperature_2m', 'value': temperature_2m, 'low': -90, 'high': 60},
        {'metric': 'relative_humidity_2m', 'value': relative_humidity_2m, 'low': 0, 'high': 100},
        {'metric': 'wind_speed_10m', 'value': wind_speed_10m, 'low': 0, 'high': 500},
        {'metric': 'precipitation', 'value': precipitation, 'low': 0, 'high': 500},
        {'metric': 'surface_pressure', 'value': surface_pressure, 'low': 300, 'high': 1100},
        {'metric': 'weather_code', 'value': weather_code, 'low': 0, 'high': 99}], recursive := true)
    FROM {{weather_staging}}
)
SELECT event_date, metric, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value < low) AS below_count, count(*) FILTER (value > high) AS above_count,
    below_count + above_count = 0 AS passed
FROM readings
GROUP BY event_date, metric
