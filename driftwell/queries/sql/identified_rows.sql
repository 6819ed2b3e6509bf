-- The rows of `revisions`, which the including statement defines, with their event_id and event_date.
SELECT *,
    md5(event_ts::VARCHAR || '|' || list_reduce([
        regexp_replace(CASE WHEN contains(x::VARCHAR, 'e') THEN x::VARCHAR::DECIMAL(38, 30)::VARCHAR
            ELSE x::VARCHAR END, '(\.\d+?)0*$', '\1')
        FOR x IN [latitude, longitude]], lambda a, b: a || '|' || b)) AS event_id,
    event_ts::DATE AS event_date
FROM revisions
