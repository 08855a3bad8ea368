WITH portfolio AS (SELECT * FROM policies WHERE policy_id IS DISTINCT FROM 'policyID')
SELECT 'county' AS section, county AS label, count(*) AS n_rows, NULL::DOUBLE AS figure FROM portfolio GROUP BY county
UNION ALL
SELECT 'construction', construction, count(*), ((20000 * count(*) // sum(count(*)) OVER () + 1) // 2) / 10000
FROM portfolio GROUP BY construction
UNION ALL
SELECT 'appreciation', NULL, count(tiv_2012 - tiv_2011), avg(tiv_2012 - tiv_2011) FROM portfolio
