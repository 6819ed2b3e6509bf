SELECT fetch_id, variable_name, slot_no,
    max(text) FILTER (variable_name = 'time') OVER (PARTITION BY fetch_id, slot_no) AS event_time,
    number AS reading, latitude, longitude, fetched_at
FROM {{forecast_elements}}
QUALIFY variable_name != 'time'
