-- forecast_responses with the reason why each is unusable, null for a good one.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM forecast_responses
), measured AS (
    SELECT *,
        json_type(doc, '$.hourly.*') AS member_types,
        json_array_length(doc, '$.hourly.*') AS lengths,
        [json_type(doc, '$.latitude'), json_type(doc, '$.longitude')] AS coordinate_types
    FROM documents
)
SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN len([t FOR t IN coordinate_types IF t IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) < 2 THEN 'no_location'
        WHEN json_type(doc, '$.hourly') IS DISTINCT FROM 'OBJECT' OR list_distinct(member_types) != ['ARRAY']
            THEN 'no_hourly'
        WHEN list_min(lengths) < list_max(lengths) THEN 'ragged'
        WHEN lengths[1] = 0 THEN 'no_hours'
    END AS reason,
    CASE WHEN reason IS NULL THEN lengths[1] ELSE 0 END::INT AS hour_count
FROM measured
