WITH boxed AS (
    SELECT county, tiv_2012 AS x, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.5) OVER own AS q2,
           quantile_cont(x, 0.75) OVER own AS q3
    FROM policies WHERE tiv_2012 IS NOT NULL
    WINDOW own AS (PARTITION BY county)
)
SELECT county, count(*) AS n_rows, q1, q2, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM boxed)
GROUP BY ALL
