FROM {{weather_daily}}
WHERE event_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
