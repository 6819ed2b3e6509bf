WITH revisions AS (
    FROM {{typed_events}}
    UNION ALL BY NAME
    FROM {{typed_projection}} WHERE event_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT * EXCLUDE (merge_action), CASE merge_action WHEN 'unchanged' THEN 'feed' ELSE 'import' END AS origin
FROM {{merged_hours}}
