SELECT f.gvkey, f.fyear, f.datadate, l.permno, f.sich, f.epspx, f.prcc_f, f.ajex, f.assets, f.ceq
FROM {{statement_extract}} f
JOIN {{link_extract}} l
  ON l.gvkey = f.gvkey AND f.datadate BETWEEN l.linkdt AND coalesce(l.linkenddt, DATE '2099-12-31')
JOIN security_names n ON n.permno = l.permno AND f.datadate BETWEEN n.namedt AND n.nameenddt
WHERE n.shrcd IN (10, 11) AND n.exchcd IN (1, 2, 3) AND f.fyr = 12 AND f.prcc_f > 1
  AND (f.sich IS NULL OR f.sich NOT BETWEEN 6000 AND 6999)
  AND f.fyear IS NOT NULL AND f.epspx IS NOT NULL AND f.ajex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.gvkey, f.fyear ORDER BY f.datadate DESC, l.permno DESC) = 1
