SELECT f.gvkey, f.fyear, f.permno, f.datadate, product(1 + m.ret) - 1 AS annual_ret
FROM {{firm_years_linked}} f
JOIN (SELECT DISTINCT * FROM {{return_extract}} WHERE ret IS NOT NULL) m
  ON m.permno = f.permno AND date_diff('month', m.ret_date, f.datadate) BETWEEN 0 AND 11
GROUP BY ALL
HAVING count(*) >= 12
