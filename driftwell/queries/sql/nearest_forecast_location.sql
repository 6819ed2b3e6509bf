WITH grid AS (
    SELECT DISTINCT latitude AS grid_latitude, longitude AS grid_longitude
    FROM weather_events
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
    -- Half a degree of latitude is more than the radius.
    SELECT location_id, grid_latitude, grid_longitude, round(2 * 6371000 * asin(sqrt(least(1,
        sin(radians(grid_latitude - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(grid_latitude)) * sin(radians(grid_longitude - longitude) / 2) ^ 2
    ))))::BIGINT AS distance_m
    FROM locations JOIN grid ON grid_latitude BETWEEN latitude - 0.5 AND latitude + 0.5
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND distance_m <= 50000
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_m, grid_latitude, grid_longitude) = 1
)
SELECT location_id, grid_latitude, grid_longitude, distance_m FROM locations LEFT JOIN near USING (location_id)
