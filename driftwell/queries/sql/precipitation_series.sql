SELECT event_date, latitude, longitude, total_precipitation FROM {{weather_daily}}
