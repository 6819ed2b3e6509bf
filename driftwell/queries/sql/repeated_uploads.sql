SELECT upload_id, full_name, first(upload_id) OVER copies AS first_upload_id, row_number() OVER copies AS copy_no,
    strlen(payload) AS payload_bytes
FROM (SELECT *, coalesce(target_namespace, 'raw') || '.' || coalesce(target_table, 'events') AS full_name FROM uploads)
WINDOW copies AS (PARTITION BY full_name, payload ORDER BY received_at, upload_id)
QUALIFY copy_no > 1
