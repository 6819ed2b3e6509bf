WITH typed AS (
    SELECT *, snapshot_id IN (SELECT snapshot_id FROM {{check_not_null_rows}}) AS is_bad FROM {{typed_events}}
), revisions AS (
    FROM typed WHERE NOT is_bad
), retracted AS (
    SELECT event_ts::DATE AS event_date, latitude, longitude, count(*) AS taken FROM typed WHERE is_bad GROUP BY ALL
)
SELECT daily.*, coalesce(taken, 0) AS retracted_rows
FROM {{daily_figures}} AS daily LEFT JOIN retracted USING (event_date, latitude, longitude)
