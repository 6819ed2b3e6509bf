-- The loads that the raw table and live.forecasts keep after the feed has run with a sweep at 02:00 each night.
WITH timed AS (
    SELECT fetch_id, reason, hour_count, max(fetched_at) OVER (ORDER BY fetch_id) AS clock,
        date_trunc('day', clock - INTERVAL 2 HOUR) + INTERVAL 2 HOUR AS night
    FROM {{assessed_responses}}
), last_sweep AS (
    SELECT nullif(max(night), min(night)) AS swept_at FROM timed
), loads AS (
    SELECT full_name, snapshot_id AS load_id, timestamp_ms,
        (SELECT count(*) FROM weather_events AS raw WHERE raw.snapshot_id = log.snapshot_id) AS rows_added,
        true AS was_swept
    FROM table_snapshots AS log WHERE full_name = 'raw.weather_events'
    UNION ALL
    SELECT 'live.forecasts', fetch_id, floor(epoch_us(clock) / 1000)::BIGINT, hour_count, night < swept_at
    FROM timed, last_sweep WHERE reason IS NULL
)
SELECT full_name, load_id, timestamp_ms, rows_added, (sum(rows_added) OVER in_order)::BIGINT AS total_rows
FROM loads, last_sweep
WINDOW in_order AS (PARTITION BY full_name ORDER BY timestamp_ms, load_id)
QUALIFY (lead(was_swept) OVER in_order AND epoch_ms(timestamp_ms) < swept_at - INTERVAL 7 DAY) IS NOT TRUE
