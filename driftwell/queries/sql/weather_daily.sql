WITH revisions AS {{typed_events}}
FROM {{daily_figures}}
