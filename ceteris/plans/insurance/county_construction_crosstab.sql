WITH counts AS (
    SELECT county, construction, count(*) AS n FROM policies
    WHERE county IS NOT NULL AND construction IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT county, sum(n) AS total, unnest((SELECT list(DISTINCT construction) FROM counts)) AS construction
    FROM counts GROUP BY county
)
SELECT county, construction, coalesce(n, 0) AS n_rows, n_rows / total AS county_share
FROM grid LEFT JOIN counts USING (county, construction)
