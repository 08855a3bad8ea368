WITH rounded AS (
    SELECT *, 100 * obs_value::VARCHAR::DECIMAL(34, 15) AS cents,
           if(abs(cents % 1) = 0.5, trunc(cents) + trunc(cents) % 2, round(cents))::DOUBLE / 100 AS x
    FROM {{indicator_records}} WHERE obs_year BETWEEN 2019 AND 2024
)
SELECT indicator_id, country, max(x) FILTER (obs_year = 2019) AS y2019, max(x) FILTER (obs_year = 2020) AS y2020,
       max(x) FILTER (obs_year = 2021) AS y2021, max(x) FILTER (obs_year = 2022) AS y2022,
       max(x) FILTER (obs_year = 2023) AS y2023, max(x) FILTER (obs_year = 2024) AS y2024
FROM rounded
GROUP BY ALL
