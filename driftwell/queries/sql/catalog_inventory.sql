WITH loads AS (
    SELECT full_name, count(*) AS snapshots, last(snapshot_id ORDER BY timestamp_ms, snapshot_id) AS newest_id,
        max(timestamp_ms) AS newest_ms
    FROM table_snapshots
    GROUP BY full_name
)
SELECT full_name, CASE WHEN contains(full_name, '.') THEN split_part(full_name, '.', 1) END AS namespace_name,
    regexp_replace(full_name, '^[^.]*\.', '') AS short_name, coalesce(snapshots, 0) AS snapshot_count,
    newest_id AS current_snapshot_id, newest_ms AS current_timestamp_ms, count(file_path) AS file_count,
    count(*) FILTER (size_bytes < 33554432) AS small_file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM catalog_tables LEFT JOIN loads USING (full_name) LEFT JOIN data_files USING (full_name)
GROUP BY ALL
