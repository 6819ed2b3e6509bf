-- Every element of every hourly array of the good responses.
WITH variables AS (
    SELECT fetch_id, fetched_at, (doc ->> 'latitude')::DOUBLE AS latitude, (doc ->> 'longitude')::DOUBLE AS longitude,
        CASE WHEN json_type(doc, '$.timezone') = 'VARCHAR' THEN doc ->> 'timezone' ELSE 'UTC' END AS timezone,
        unnest(json_keys(doc, '$.hourly')) AS variable_name, unnest(json_extract(doc, '$.hourly.*')) AS series
    FROM {{assessed_responses}}
    WHERE reason IS NULL
), elements AS (
    SELECT * EXCLUDE (series), unnest(series::JSON[]) AS element, generate_subscripts(series::JSON[], 1)::INT AS slot_no
    FROM variables
)
SELECT *,
    CASE WHEN json_type(element) = 'VARCHAR' THEN element ->> '$' END AS text,
    CASE WHEN json_type(element) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN element::DOUBLE END AS number
FROM elements
