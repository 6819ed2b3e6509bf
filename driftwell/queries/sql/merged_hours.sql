-- The newest of `revisions`, each compared with the staged row of its slot.
SELECT merged.*,
    CASE WHEN earlier.whole IS NULL THEN 'inserted'
        WHEN earlier.whole IS NOT DISTINCT FROM merged THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM {{newest_revisions}} AS merged
LEFT JOIN (SELECT *, staged AS whole FROM {{weather_staging}} AS staged) AS earlier
    ON earlier.event_ts IS NOT DISTINCT FROM merged.event_ts
    AND earlier.latitude IS NOT DISTINCT FROM merged.latitude
    AND earlier.longitude IS NOT DISTINCT FROM merged.longitude
