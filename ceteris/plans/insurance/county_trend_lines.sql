SELECT county, n_rows, if(fits, slope, NULL) AS slope,
       if(fits, if(abs(intercept) < 0.001, 0, intercept), NULL) AS intercept, if(fits AND varies, r2, NULL) AS r2
FROM (
    SELECT county, count(*) AS n_rows, n_rows >= 3 AND count(DISTINCT tiv_2011) > 1 AS fits,
           count(DISTINCT tiv_2012) > 1 AS varies, regr_slope(tiv_2012, tiv_2011) AS slope,
           regr_intercept(tiv_2012, tiv_2011) AS intercept, pow(corr(tiv_2012, tiv_2011), 2) AS r2
    FROM policies WHERE tiv_2011 IS NOT NULL AND tiv_2012 IS NOT NULL GROUP BY county
)
