WITH revisions AS {{events_and_forecasts}}
FROM {{daily_figures}}
