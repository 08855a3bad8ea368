SELECT county, quantile_cont(tiv_2012, 0.01) AS p01, quantile_cont(tiv_2012, 0.5) AS p50,
       quantile_cont(tiv_2012, 0.99) AS p99
FROM policies WHERE tiv_2012 IS NOT NULL
GROUP BY county
