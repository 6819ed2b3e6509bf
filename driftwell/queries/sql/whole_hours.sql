FROM {{located_hours}}
WHERE event_ts = date_trunc('hour', event_ts)
