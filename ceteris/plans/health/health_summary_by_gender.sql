SELECT gender, variable, count(x) AS n_obs, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS sd,
       min(x) AS min_value, max(x) AS max_value, count(DISTINCT x) AS n_unique,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM (
    SELECT gender, unnest(['age', 'poverty', 'bmi', 'active_days', 'alcohol_days']) AS variable,
           unnest([age, poverty, bmi, active_days, alcohol_days]) AS x
    FROM workers
)
GROUP BY gender, variable
