WITH months AS (
  SELECT gvkey, fyear, month_no::INT AS month_no, permno,
         (date_trunc('month', datadate) - to_months((12 - month_no)::INT))::DATE AS month_start
  FROM {{firm_years_linked}}, range(1, 13) AS numbers(month_no)
), grown AS (
  SELECT f.*, count(ret)::INT AS n_returns, product(1 + ret) AS month_growth
  FROM months f
  LEFT JOIN (SELECT DISTINCT * FROM {{return_extract}}) m
    ON m.permno = f.permno AND date_trunc('month', m.ret_date) = f.month_start
  GROUP BY ALL
)
SELECT *, CASE WHEN count(month_growth) OVER so_far = month_no THEN product(month_growth) OVER so_far END AS growth_to_date,
       sum(n_returns) OVER (PARTITION BY gvkey, fyear) >= 12 AS full_year
FROM grown
WINDOW so_far AS (PARTITION BY gvkey, fyear ORDER BY month_no)
