SELECT w.worker_id, d.donor_id, d.squared_distance, d.logwage_filled
FROM workers w
LEFT JOIN LATERAL (
    SELECT o.worker_id AS donor_id, o.logwage AS logwage_filled,
           round(pow(o.hgc - w.hgc, 2) + pow(o.tenure - w.tenure, 2) + pow(o.age - w.age, 2), 6) AS squared_distance
    FROM workers o WHERE o.logwage IS NOT NULL AND squared_distance IS NOT NULL
    ORDER BY squared_distance, donor_id LIMIT 1
) d ON true
WHERE w.logwage IS NULL
