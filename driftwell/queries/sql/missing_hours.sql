SELECT latitude, longitude, event_ts + INTERVAL 1 HOUR AS gap_start,
    lead(event_ts) OVER (PARTITION BY latitude, longitude ORDER BY event_ts) - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', event_ts, gap_end) AS hour_count
FROM {{whole_hours}}
QUALIFY hour_count > 0
