SELECT event_date, count(*) AS row_count,
    count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS location_count,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM {{weather_staging}}
GROUP BY event_date
