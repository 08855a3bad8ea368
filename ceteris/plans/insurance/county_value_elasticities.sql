WITH lines AS (
    SELECT county, count(*) AS n_obs, regr_intercept(y, x) AS height, regr_slope(y, x) AS slope,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS r2, avg(x * x) AS mean_square,
           regr_syy(y, x) * coalesce(1 - r2, 0) / (n_obs - 2) / regr_sxx(y, x) AS slope_variance
    FROM (SELECT county, ln(tiv_2011) AS x, ln(tiv_2012) AS y FROM policies WHERE tiv_2011 > 0 AND tiv_2012 > 0)
    GROUP BY county HAVING n_obs >= 50 AND min(x) < max(x)
)
SELECT *, estimate / nullif(std_error, 0) AS t_value
FROM (
    SELECT county, unnest(['intercept', 'log_value']) AS term, unnest([height, slope]) AS estimate,
           sqrt(slope_variance * unnest([mean_square, 1])) AS std_error,
           n_obs, r2, 1 - (1 - r2) * (n_obs - 1) / (n_obs - 2) AS adj_r2
    FROM lines
)
