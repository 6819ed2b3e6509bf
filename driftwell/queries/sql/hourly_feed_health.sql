SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS attempt_count,
    count(*) FILTER (reason IS NULL) AS good_count, count(*) FILTER (http_status IS NULL) AS no_answer_count,
    count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS http_error_count,
    attempt_count - good_count - no_answer_count - http_error_count AS bad_payload_count,
    sum(hour_count)::BIGINT AS rows_delivered
FROM {{assessed_responses}}
GROUP BY window_start
