WITH attempts AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER fetches AS successes, lead(fetched_at) OVER fetches AS next_at,
        row_number() OVER fetches AS attempt_no
    FROM {{assessed_responses}}
    WINDOW fetches AS (PARTITION BY location_id ORDER BY fetched_at, fetch_id)
)
SELECT first(fetch_id ORDER BY attempt_no) AS first_fetch_id, location_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, count(*) AS failed_count, last(next_at ORDER BY attempt_no) AS recovered_at
FROM attempts
WHERE reason IS NOT NULL
GROUP BY location_id, successes
