WITH wet AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY latitude, longitude ORDER BY event_ts)
        IS DISTINCT FROM event_ts - INTERVAL 1 HOUR AS opens
    FROM {{whole_hours}}
    WHERE precipitation > 0
), spells AS (
    SELECT *, max(event_ts) FILTER (opens) OVER (PARTITION BY latitude, longitude ORDER BY event_ts) AS spell_start
    FROM wet
)
SELECT latitude, longitude, spell_start, max(event_ts) AS spell_end, count(*) AS wet_hours,
    sum(precipitation) AS total_precipitation, max(precipitation) AS peak_precipitation
FROM spells
GROUP BY ALL
