WITH days AS {{located_days}}
SELECT today.event_date, latitude, longitude, count(*) AS days_in_window,
    avg(past.avg_temperature_2m) AS temperature_7d, sum(past.total_precipitation) AS precipitation_7d,
    max(today.avg_temperature_2m - past.avg_temperature_2m) FILTER (past.event_date = today.event_date - 1)
        AS temperature_change
FROM days AS today JOIN days AS past USING (latitude, longitude)
WHERE past.event_date BETWEEN today.event_date - 6 AND today.event_date
GROUP BY ALL
