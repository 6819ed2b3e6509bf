WITH numbers AS (
    SELECT event_time, fetched_at, timezone, nullif(regexp_extract(
        trim(COLUMNS('.*(?:_2m|_10m|itude)$|^precipitation$|^surface_pressure$|^weather_code$'), ' '),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS '\0'
    FROM weather_imports
), source AS (
    SELECT event_time, fetched_at, timezone,
        try_cast(COLUMNS('^(temp.*|wind.*|precip.*|surface.*|.*itude)$') AS DOUBLE) AS '\1',
        try_cast(round(try_cast(COLUMNS('^(relative.*|weather.*)$') AS DECIMAL(38, 18))) AS BIGINT) AS '\1'
    FROM numbers
)
SELECT event_ts, temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, surface_pressure, weather_code,
    latitude, longitude, timezone, fetched_at
FROM {{typed_rows}}
