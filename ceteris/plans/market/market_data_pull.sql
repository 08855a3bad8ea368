SELECT 'fundamentals' AS dataset, count(*) AS n_rows, count(DISTINCT gvkey) AS n_ids,
       min(datadate) AS first_date, max(datadate) AS last_date
FROM {{statement_extract}}
UNION ALL
SELECT 'stock_months', count(*), count(DISTINCT permno), min(ret_date), max(ret_date) FROM {{return_extract}}
UNION ALL
SELECT 'security_names', count(*), count(DISTINCT permno), min(namedt), max(namedt) FROM security_names
UNION ALL
SELECT 'firm_links', count(*), count(DISTINCT gvkey), min(linkdt), max(linkdt) FROM {{link_extract}}
