SELECT location_id, count(fetch_id) AS attempt_count, count(fetch_id) FILTER (reason IS NULL) AS good_count,
    max(fetched_at) AS last_attempt_at, max(fetched_at) FILTER (reason IS NULL) AS last_good_at,
    (epoch_us(TIMESTAMP '2024-03-14') - epoch_us(last_good_at)) // 1000000 AS age_seconds,
    CASE WHEN good_count = 0 THEN 'never' WHEN age_seconds <= 21600 THEN 'fresh' ELSE 'stale' END AS freshness
FROM locations
LEFT JOIN (FROM {{assessed_responses}} WHERE fetched_at <= TIMESTAMP '2024-03-14') USING (location_id)
GROUP BY location_id
