WITH staged AS {{weather_staging}}, daily AS {{weather_daily}},
results (relation_name, column_name, check_name, failures) AS (
    SELECT 'weather_events', 'event_time', 'not_null', count(*) FROM weather_events WHERE event_time IS NULL
    UNION ALL SELECT 'stg_weather', 'event_id', 'not_null', count(*) FROM staged WHERE event_id IS NULL
    UNION ALL SELECT 'stg_weather', 'event_ts', 'not_null', count(*) FROM staged WHERE event_ts IS NULL
    UNION ALL SELECT 'stg_weather', 'event_date', 'not_null', count(*) FROM staged WHERE event_date IS NULL
    UNION ALL SELECT 'fct_weather_daily', 'event_date', 'not_null', count(*) FROM daily WHERE event_date IS NULL
    UNION ALL SELECT 'fct_weather_daily', 'latitude', 'not_null', count(*) FROM daily WHERE latitude IS NULL
    UNION ALL SELECT 'fct_weather_daily', 'longitude', 'not_null', count(*) FROM daily WHERE longitude IS NULL
    UNION ALL SELECT 'fct_weather_daily', 'hourly_records', 'not_null', count(*) FROM daily WHERE hourly_records IS NULL
    UNION ALL SELECT 'stg_weather', 'event_id', 'unique', count(event_id)
        FROM (SELECT event_id FROM staged GROUP BY event_id HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
