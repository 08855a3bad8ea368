SELECT worker_id, coalesce(bmi, avg(bmi) OVER ()) AS bmi_filled,
       coalesce(race, (SELECT race FROM workers GROUP BY race ORDER BY count(race) DESC, race LIMIT 1)) AS race_filled,
       (active_days IS NULL)::INT AS active_days_missing, coalesce(active_days, 50) AS active_days_filled
FROM workers
