WITH loaded AS (
    SELECT *, timestamp_ms - floor(epoch_us(fetched_at) / 1000)::BIGINT AS delay_ms,
        max(fetched_at) OVER (
            PARTITION BY event_ts, latitude, longitude
            ORDER BY timestamp_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM {{dated_events}} JOIN table_snapshots USING (snapshot_id)
    WHERE full_name = 'raw.weather_events'
)
SELECT epoch_ms(timestamp_ms)::DATE AS commit_date, count(*) AS row_count,
    count(*) FILTER (delay_ms > 300000) AS late_rows, count(*) FILTER (newest_before > fetched_at) AS superseded_rows,
    max(delay_ms) AS max_delay_ms
FROM loaded
GROUP BY ALL
