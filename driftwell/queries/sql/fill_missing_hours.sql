WITH known AS (
    FROM {{whole_hours}} WHERE temperature_2m BETWEEN -90 AND 60
), calendar AS (
    SELECT latitude, longitude, unnest(generate_series(min(event_ts), max(event_ts), INTERVAL 1 HOUR)) AS event_ts
    FROM known
    GROUP BY latitude, longitude
), placed AS (
    SELECT c.*, a.temperature_2m AS earlier, b.temperature_2m AS later,
        date_diff('hour', a.event_ts, c.event_ts) AS step, date_diff('hour', a.event_ts, b.event_ts) AS span
    FROM calendar AS c
    ASOF JOIN known AS a ON a.latitude = c.latitude AND a.longitude = c.longitude AND a.event_ts <= c.event_ts
    ASOF JOIN known AS b ON b.latitude = c.latitude AND b.longitude = c.longitude AND b.event_ts >= c.event_ts
)
SELECT event_ts, latitude, longitude,
    CASE WHEN span = 0 THEN earlier WHEN span <= 6 THEN earlier + (later - earlier) * step / span END AS temperature_2m,
    CASE WHEN span = 0 THEN 'known' WHEN span <= 6 THEN 'interpolated' ELSE 'missing' END AS fill_kind
FROM placed
