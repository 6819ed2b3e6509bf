-- The typed rows of the raw table once the responses are appended to it.
WITH source AS (FROM weather_events UNION ALL BY NAME FROM {{forecast_ingest}})
FROM {{typed_rows}}
