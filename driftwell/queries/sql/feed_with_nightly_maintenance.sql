WITH loads AS (
    SELECT epoch_ms(timestamp_ms) AS committed_at, NULL AS fetched_at, 0 AS hour_count
    FROM table_snapshots WHERE full_name = 'raw.weather_events'
    UNION ALL
    SELECT fetched_at, fetched_at, hour_count FROM {{assessed_responses}} WHERE reason IS NULL
), nights AS (
    SELECT run_at, count(fetched_at) AS responses, count(committed_at) AS ever_loaded,
        greatest(count(*) FILTER (committed_at >= run_at - INTERVAL 7 DAY), least(count(committed_at), 1)) AS kept,
        coalesce(sum(hour_count), 0) AS new_rows
    FROM generate_series(TIMESTAMP '2024-03-11 02:00:00', TIMESTAMP '2024-03-14 02:00:00', INTERVAL 1 DAY) AS n (run_at)
    LEFT JOIN loads ON fetched_at IS NULL OR fetched_at < run_at
    GROUP BY run_at
)
SELECT run_at, responses - lag(responses, 1, 0) OVER (ORDER BY run_at) AS loads_added,
    ever_loaded - kept - lag(ever_loaded - kept, 1, 0) OVER (ORDER BY run_at) AS loads_expired,
    kept AS loads_kept, (new_rows + (SELECT count(*) FROM weather_events))::BIGINT AS table_rows
FROM nights
