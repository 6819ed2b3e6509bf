SELECT lead_hours, count(*) AS pair_count, avg(miss) AS mean_error, avg(abs(miss)) AS mean_absolute_error,
    sqrt(avg(miss * miss)) AS root_mean_square_error
FROM (SELECT *, forecast_temperature - settled_temperature AS miss FROM {{forecast_pairs}})
GROUP BY lead_hours
