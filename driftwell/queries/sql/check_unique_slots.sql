WITH revisions AS {{typed_events}}
SELECT event_id, count(*) AS record_count, count(DISTINCT snapshot_id) AS load_count
FROM {{identified_rows}}
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
