WITH loads AS (
    SELECT snapshot_id, timestamp_ms, count(weather_events.snapshot_id) AS rows_added
    FROM table_snapshots LEFT JOIN weather_events USING (snapshot_id)
    WHERE full_name = 'raw.weather_events'
    GROUP BY ALL
)
SELECT snapshot_id, timestamp_ms, row_number() OVER commits AS load_no, rows_added,
    (sum(rows_added) OVER commits)::BIGINT AS total_rows, load_no = count(*) OVER () AS is_current
FROM loads
WINDOW commits AS (ORDER BY timestamp_ms, snapshot_id)
