SELECT event_date, latitude, longitude,
    unnest(['max_temperature_2m', 'min_temperature_2m']) AS metric,
    unnest([max_temperature_2m, min_temperature_2m]) AS temperature
FROM {{weather_daily}}
