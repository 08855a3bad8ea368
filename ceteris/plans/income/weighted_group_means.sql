SELECT trim(native_country, ' ') AS native_country, count(*) AS n_persons, sum(fnlwgt)::BIGINT AS total_weight,
       sum(fnlwgt::DOUBLE * work_hours) / sum(fnlwgt) FILTER (work_hours IS NOT NULL) AS mean_hours,
       sum(fnlwgt::DOUBLE * coalesce(work_hours, 0)) / sum(fnlwgt) AS mean_hours_zero_filled
FROM census WHERE fnlwgt > 0
GROUP BY 1
