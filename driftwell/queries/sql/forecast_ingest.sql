SELECT fetch_id, slot_no,
    max(text) FILTER (variable_name = 'time') AS event_time,
    max(number) FILTER (variable_name = 'temperature_2m') AS temperature_2m,
    try_cast(round(max(number) FILTER (variable_name = 'relative_humidity_2m')) AS BIGINT) AS relative_humidity_2m,
    max(number) FILTER (variable_name = 'wind_speed_10m') AS wind_speed_10m,
    max(number) FILTER (variable_name = 'precipitation') AS precipitation,
    try_cast(round(max(number) FILTER (variable_name = 'weather_code')) AS BIGINT) AS weather_code,
    max(number) FILTER (variable_name = 'surface_pressure') AS surface_pressure,
    latitude, longitude, timezone, strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS fetched_at
FROM {{forecast_elements}}
GROUP BY ALL
