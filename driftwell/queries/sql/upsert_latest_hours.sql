WITH revisions AS {{events_and_forecasts}}
FROM {{merged_hours}}
