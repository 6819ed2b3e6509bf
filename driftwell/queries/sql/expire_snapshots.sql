SELECT snapshot_id, full_name, timestamp_ms, CASE
        WHEN row_number() OVER (PARTITION BY full_name ORDER BY timestamp_ms DESC, snapshot_id DESC) = 1 THEN 'current'
        WHEN epoch_ms(timestamp_ms) < TIMESTAMP '2024-03-04 02:00:00' THEN 'expired'
        ELSE 'kept'
    END AS outcome
FROM table_snapshots
