WITH summaries AS (
    SELECT {
        'data_type': CASE typeof(any_value(COLUMNS(*)))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long' ELSE 'double' END,
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'least': min(try_cast(COLUMNS(*) AS DOUBLE)),
        'most': max(try_cast(COLUMNS(*) AS DOUBLE))}
    FROM weather_events
)
SELECT column_name, (row_number() OVER ())::INT AS column_no, s.data_type, s.row_count, s.null_count, s.distinct_count,
    CASE WHEN s.data_type != 'string' THEN s.least END AS min_number,
    CASE WHEN s.data_type != 'string' THEN s.most END AS max_number
FROM (UNPIVOT summaries ON COLUMNS(*) INTO NAME column_name VALUE s)
