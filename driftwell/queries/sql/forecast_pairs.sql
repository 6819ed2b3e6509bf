-- Each revision fetched ahead of its hour, beside the hour's settled revision.
WITH revisions AS {{distinct_revisions}}
SELECT event_ts, latitude, longitude, early.fetched_at, early.temperature_2m AS forecast_temperature,
    settled.temperature_2m AS settled_temperature,
    (epoch_us(event_ts) - epoch_us(early.fetched_at)) // 3600000000 AS lead_hours
FROM revisions AS early JOIN {{newest_revisions}} AS settled USING (event_ts, latitude, longitude)
WHERE early.fetched_at < event_ts AND settled.fetched_at >= event_ts
    AND forecast_temperature BETWEEN -90 AND 60 AND settled_temperature BETWEEN -90 AND 60
