SELECT bin_no, count(*) AS n_rows, avg(tiv_2011) AS mean_x, avg(tiv_2012) AS mean_y
FROM (
    SELECT *, (1 + 20 * (rank() OVER (ORDER BY tiv_2011) - 1) // count(*) OVER ())::INT AS bin_no
    FROM policies WHERE tiv_2011 IS NOT NULL AND tiv_2012 IS NOT NULL
)
GROUP BY bin_no
