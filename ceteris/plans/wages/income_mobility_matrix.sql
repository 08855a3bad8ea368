WITH centiles AS (
    SELECT (1 + 100 * (rank() OVER (ORDER BY parent_faminc) - 1) // count(*) OVER ())::INT AS parent_centile,
           (1 + 100 * (rank() OVER (ORDER BY faminc) - 1) // count(*) OVER ())::INT AS child_centile
    FROM workers WHERE parent_faminc IS NOT NULL AND faminc IS NOT NULL
), cells AS (
    SELECT *, count(*) AS n_workers, count(*) / sum(count(*)) OVER (PARTITION BY parent_centile) AS probability
    FROM centiles GROUP BY parent_centile, child_centile
)
SELECT *, (
    SELECT avg(staying)
    FROM (SELECT sum(if(parent_centile = child_centile, probability, 0)) AS staying FROM cells GROUP BY parent_centile)
) AS mean_staying
FROM cells
