WITH periods AS (
    SELECT *, unnest(['week', 'month']) AS period_kind FROM {{located_hours}}
), scopes AS (
    FROM periods UNION ALL SELECT * REPLACE (NULL AS latitude, NULL AS longitude) FROM periods
), hours AS (
    SELECT *, struct_pack(
        period_kind, period_start := date_trunc(period_kind, event_ts)::DATE, latitude, longitude) AS grain
    FROM scopes
)
FROM {{weather_measures}}
