-- One row per day and location, from the newest of `revisions`.
WITH hours AS (SELECT *, struct_pack(event_date, latitude, longitude) AS grain FROM {{newest_revisions}})
SELECT * EXCLUDE (day_count) FROM {{weather_measures}}
