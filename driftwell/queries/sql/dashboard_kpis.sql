WITH figures AS (
    SELECT avg(avg_temperature_2m) AS avg_daily_temperature, max(max_wind_speed) AS max_wind_speed,
        coalesce(sum(total_precipitation), 0) AS total_precipitation
    FROM {{weather_daily}}
)
SELECT *, printf('%.1f °C', avg_daily_temperature) AS temperature_label,
    printf('%.1f km/h', max_wind_speed) AS wind_label, printf('%.1f mm', total_precipitation) AS precipitation_label
FROM figures
