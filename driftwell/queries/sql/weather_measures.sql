-- The measures for each value of the struct `grain` in `hours`, which the including statement defines.
SELECT unnest(grain),
    max(temperature_2m) AS max_temperature_2m,
    min(temperature_2m) AS min_temperature_2m,
    avg(temperature_2m) AS avg_temperature_2m,
    avg(relative_humidity_2m) AS avg_humidity,
    max(wind_speed_10m) AS max_wind_speed,
    sum(precipitation) AS total_precipitation,
    avg(surface_pressure) AS avg_surface_pressure,
    count(*) AS hourly_records,
    max(fetched_at) AS last_fetched_at,
    count(DISTINCT event_date) AS day_count
FROM hours
GROUP BY grain
