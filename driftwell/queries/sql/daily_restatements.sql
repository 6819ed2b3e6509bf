WITH at_midnight AS (
    WITH revisions AS (FROM {{committed_events}} WHERE epoch_ms(timestamp_ms) < event_ts::DATE + 1)
    FROM {{daily_figures}}
), at_last AS (
    WITH revisions AS {{committed_events}}
    FROM {{daily_figures}}
)
SELECT event_date, latitude, longitude,
    coalesce(a.hourly_records, 0) AS first_records, b.hourly_records AS final_records,
    a.avg_temperature_2m AS first_temperature, b.avg_temperature_2m AS final_temperature,
    a.total_precipitation AS first_precipitation, b.total_precipitation AS final_precipitation
FROM at_last AS b LEFT JOIN at_midnight AS a USING (event_date, latitude, longitude)
WHERE event_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND (
    first_records != final_records
    OR coalesce(abs(first_temperature - final_temperature) > 1e-6, first_temperature IS DISTINCT FROM final_temperature)
    OR coalesce(
        abs(first_precipitation - final_precipitation) > 1e-6,
        first_precipitation IS DISTINCT FROM final_precipitation))
