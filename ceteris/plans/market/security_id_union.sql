SELECT permno, count(*) AS n_rows, count(DISTINCT origin)::INT AS n_sources,
       string_agg(DISTINCT origin, ',' ORDER BY origin) AS sources
FROM (
    SELECT permno, 'stock_months' AS origin FROM stock_months
    UNION ALL SELECT permno, 'security_names' FROM security_names
    UNION ALL SELECT permno, 'firm_links' FROM firm_links
)
GROUP BY permno
