SELECT weather_events.*
FROM weather_events JOIN table_snapshots USING (snapshot_id)
WHERE full_name = 'raw.weather_events' AND timestamp_ms <= epoch_ms(TIMESTAMP '2024-03-01 12:00:00')
