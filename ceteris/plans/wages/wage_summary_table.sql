WITH variables AS (SELECT ['logwage', 'hgc', 'college_grad', 'tenure', 'age', 'is_married'] AS listed)
SELECT variable, count(x) AS n_obs, count(worker_id) - count(x) AS n_missing, count(DISTINCT x) AS n_unique,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM (SELECT unnest(listed) AS variable FROM variables)
LEFT JOIN (
    SELECT worker_id, unnest((FROM variables)) AS variable,
           unnest([logwage, hgc, if(college = 'college grad', 1, 0), tenure, age, if(married = 'married', 1, 0)]) AS x
    FROM workers WHERE hgc IS NOT NULL AND tenure IS NOT NULL
) USING (variable)
GROUP BY variable
