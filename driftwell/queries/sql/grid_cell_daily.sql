SELECT event_date, floor(latitude) AS cell_latitude, floor(longitude) AS cell_longitude, count(*) AS location_count,
    avg(avg_temperature_2m) AS avg_temperature, avg(total_precipitation) AS avg_precipitation,
    max(max_wind_speed) AS max_wind_speed
FROM {{located_days}}
GROUP BY ALL
