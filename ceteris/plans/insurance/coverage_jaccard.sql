SELECT peril_a, peril_b, count(*) FILTER (a > 0 AND b > 0) AS n_both,
       count(a + b) FILTER (a > 0 OR b > 0) AS n_either, n_both / nullif(n_either, 0) AS jaccard
FROM (VALUES (1, 'eq', 'fl'), (2, 'eq', 'fr'), (3, 'eq', 'hu'), (4, 'fl', 'fr'), (5, 'fl', 'hu'), (6, 'fr', 'hu'))
     pairs (pair, peril_a, peril_b)
LEFT JOIN (
    SELECT unnest(range(1, 7)) AS pair,
           unnest([eq_site_limit, eq_site_limit, eq_site_limit, fl_site_limit, fl_site_limit, fr_site_limit]) AS a,
           unnest([fl_site_limit, fr_site_limit, hu_site_limit, fr_site_limit, hu_site_limit, hu_site_limit]) AS b
    FROM policies
) USING (pair)
GROUP BY peril_a, peril_b
