WITH answers AS (
    FROM {{assessed_responses}}
    WHERE fetched_at <= TIMESTAMP '2024-03-12 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT location_id, fetch_id,
    CASE WHEN fetch_id IS NULL THEN 'no_answer' WHEN reason IS NULL THEN 'ok' ELSE 'failed' END AS outcome,
    coalesce(hour_count, 0) AS hour_count,
    CASE WHEN outcome = 'ok' THEN (doc ->> 'latitude')::DOUBLE END AS grid_latitude,
    CASE WHEN outcome = 'ok' THEN (doc ->> 'longitude')::DOUBLE END AS grid_longitude
FROM locations LEFT JOIN answers USING (location_id)
