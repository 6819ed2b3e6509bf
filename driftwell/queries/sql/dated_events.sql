-- The typed rows that have a slot and a fetch time.
FROM {{typed_events}}
WHERE event_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND fetched_at IS NOT NULL
