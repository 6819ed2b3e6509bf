SELECT latitude, longitude, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM weather_events
WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY latitude, longitude
QUALIFY row_estimate * 50 >= total_rows
