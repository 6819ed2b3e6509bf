-- The rows of `source`, which the including statement defines, cast to the model's types. Other columns pass through.
WITH split AS (
    SELECT *, regexp_extract(
        trim(COLUMNS('^(event_time|fetched_at)$'), ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'minute', 'second', 'fraction', 'sign', 'hours', 'minutes']) AS '\1_parts'
    FROM source
    WHERE event_time IS NOT NULL
), timed AS (
    SELECT * EXCLUDE (event_time_parts, fetched_at_parts), [
        try_cast(p.day || ' ' || coalesce(nullif(p.minute, ''), '00:00') || coalesce(nullif(p.second, ''), ':00')
            || p.fraction AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(p.sign || p.hours AS INT) * 60 + try_cast(p.sign || p.minutes AS INT), 0))
        FOR p IN [event_time_parts, fetched_at_parts]] AS times
    FROM split
)
SELECT * EXCLUDE (times) REPLACE (
    CASE WHEN isfinite(temperature_2m) THEN temperature_2m END AS temperature_2m,
    CASE WHEN isfinite(wind_speed_10m) THEN wind_speed_10m END AS wind_speed_10m,
    CASE WHEN isfinite(precipitation) THEN precipitation END AS precipitation,
    CASE WHEN isfinite(surface_pressure) THEN surface_pressure END AS surface_pressure,
    CASE WHEN latitude = 0 THEN 0 WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN longitude = 0 THEN 0 WHEN isfinite(longitude) THEN longitude END AS longitude,
    times[2] AS fetched_at),
    times[1] AS event_ts
FROM timed
