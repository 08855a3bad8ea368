WITH linked AS (
    SELECT f.gvkey, f.datadate, f.ceq, min(l.permno) AS permno
    FROM fundamentals f
    LEFT JOIN firm_links l
      ON l.gvkey = f.gvkey AND f.datadate BETWEEN l.linkdt AND coalesce(l.linkenddt, DATE '9999-12-31')
    WHERE indfmt = 'INDL' AND consol = 'C' AND popsrc = 'D' AND datafmt = 'STD'
    GROUP BY ALL
)
SELECT s.*, m.ret_date, abs(m.prc) * m.shrout / 1000 AS market_value
FROM linked s
LEFT JOIN stock_months m ON m.permno = s.permno AND last_day(m.ret_date) = last_day(s.datadate)
QUALIFY row_number() OVER (PARTITION BY s.gvkey, s.datadate ORDER BY m.ret_date DESC) = 1
