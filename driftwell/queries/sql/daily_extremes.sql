WITH readings AS (
    SELECT event_date, latitude, longitude, unnest(['hottest', 'coldest', 'windiest', 'wettest']) AS category,
        unnest([max_temperature_2m, min_temperature_2m, max_wind_speed, round(total_precipitation, 6)]) AS reading,
        unnest([-1, 1, -1, -1]) AS direction
    FROM {{located_days}}
)
SELECT event_date, category,
    row_number() OVER (PARTITION BY event_date, category ORDER BY direction * reading, latitude, longitude)::INT
        AS rank_no,
    latitude, longitude, reading
FROM readings
WHERE reading IS NOT NULL
QUALIFY rank_no <= 10
