WITH assessed AS (
    SELECT *, CASE
            WHEN event_time IS NULL THEN 'no_time'
            WHEN event_time IN (SELECT event_time FROM {{typed_events}} WHERE event_ts IS NULL) THEN 'bad_time'
            WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'no_location'
        END AS reason
    FROM weather_events
)
FROM assessed WHERE reason IS NOT NULL
