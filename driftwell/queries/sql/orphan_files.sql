SELECT file_path, files.full_name, size_bytes, modified_at, CASE
        WHEN catalog_tables.full_name IS NULL THEN 'unknown_table'
        WHEN files.snapshot_id IS NULL THEN 'no_load'
        WHEN loads.snapshot_id IS NULL THEN 'unlogged_load'
    END AS reason
FROM data_files AS files
LEFT JOIN catalog_tables ON catalog_tables.full_name = files.full_name
LEFT JOIN table_snapshots AS loads ON loads.full_name = files.full_name AND loads.snapshot_id = files.snapshot_id
WHERE modified_at < TIMESTAMP '2024-03-10 02:00:00' AND reason IS NOT NULL
