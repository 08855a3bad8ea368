WITH variables AS (SELECT ['age', 'poverty', 'bmi', 'active_days', 'alcohol_days'] AS listed),
answers AS (
    SELECT worker_id, unnest((FROM variables)) AS variable, unnest([age, poverty, bmi, active_days, alcohol_days]) AS x
    FROM workers
), pairs AS (
    SELECT a.variable AS var_a, b.variable AS var_b, a.x AS x, b.x AS y,
           rank() OVER (pair ORDER BY a.x) + count(*) OVER (pair ORDER BY a.x) AS rank_x,
           rank() OVER (pair ORDER BY b.x) + count(*) OVER (pair ORDER BY b.x) AS rank_y
    FROM answers a JOIN answers b USING (worker_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    WINDOW pair AS (PARTITION BY a.variable, b.variable)
)
SELECT var_a, var_b, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(rank_x, rank_y)) AS spearman
FROM (SELECT var_a, unnest(listed) AS var_b FROM (SELECT listed, unnest(listed) AS var_a FROM variables))
LEFT JOIN pairs USING (var_a, var_b)
GROUP BY var_a, var_b
