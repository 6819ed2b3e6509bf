-- The typed rows of logged loads, with their commit time.
FROM {{typed_events}} JOIN table_snapshots USING (snapshot_id)
WHERE full_name = 'raw.weather_events'
