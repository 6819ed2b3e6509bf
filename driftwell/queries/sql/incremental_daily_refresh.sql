WITH arrived AS (
    FROM {{typed_events}}
    WHERE snapshot_id NOT IN (
        SELECT snapshot_id FROM table_snapshots
        WHERE full_name = 'raw.weather_events' AND timestamp_ms <= epoch_ms(TIMESTAMP '2024-03-05 12:00:00'))
)
SELECT *, EXISTS (
    FROM arrived
    WHERE arrived.event_ts::DATE IS NOT DISTINCT FROM daily.event_date
        AND arrived.latitude IS NOT DISTINCT FROM daily.latitude
        AND arrived.longitude IS NOT DISTINCT FROM daily.longitude) AS touched
FROM {{weather_daily}} AS daily
