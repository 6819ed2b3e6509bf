-- weather_events typed, with every revision.
WITH source AS (FROM weather_events)
FROM {{typed_rows}}
