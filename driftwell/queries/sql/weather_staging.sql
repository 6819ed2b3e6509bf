WITH revisions AS {{typed_events}}
FROM {{newest_revisions}}
