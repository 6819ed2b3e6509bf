SELECT DISTINCT * EXCLUDE (snapshot_id) FROM weather_events
