SELECT fetch_id, location_id, fetched_at, http_status, reason
FROM {{assessed_responses}}
WHERE reason IS NOT NULL
