SELECT sample_name, year(ret_date)::INT AS ret_year, count(*) AS n_rows, count(DISTINCT permno) AS n_securities,
       count(ret) AS n_returns, if(abs(avg(ret)) < 1e-12, 0, avg(ret)) AS mean_ret, max(ret_date) AS last_date
FROM (SELECT DISTINCT permno, ret_date, ret, prc, shrout FROM stock_months)
JOIN (VALUES ('all', 0, 9999), ('early', 2015, 2019), ('late', 2020, 2025)) samples(sample_name, first_year, last_year)
  ON year(ret_date) BETWEEN first_year AND last_year
GROUP BY ALL
