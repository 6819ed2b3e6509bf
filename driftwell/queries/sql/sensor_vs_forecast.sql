SELECT device_id, ts, site.latitude, site.longitude, temp_c,
    temperature_2m AS forecast_temperature, fetched_at AS forecast_fetched_at
FROM sensor_data
ASOF LEFT JOIN {{distinct_revisions}} AS forecast
    ON forecast.latitude = site.latitude AND forecast.longitude = site.longitude
    AND forecast.event_ts = date_trunc('hour', ts) AND forecast.fetched_at <= ts
