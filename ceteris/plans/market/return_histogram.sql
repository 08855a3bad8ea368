WITH months AS (
    SELECT year(ret_date)::INT AS ret_year, ret, min(ret) OVER () AS lo, max(ret) OVER () AS hi
    FROM (SELECT DISTINCT * FROM stock_months WHERE ret IS NOT NULL)
), counts AS (
    SELECT ret_year, if(lo = hi, 0, least(floor(30 * (ret - lo) / (hi - lo)), 29))::INT AS bin_no, count(*) AS n
    FROM months GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(30))::INT AS bin_no FROM (SELECT DISTINCT ret_year, lo, hi FROM months)
)
SELECT ret_year, bin_no, lo + (hi - lo) / 30 * bin_no AS bin_low, lo + (hi - lo) / 30 * (bin_no + 1) AS bin_high,
       coalesce(n, 0) AS n_rows
FROM grid LEFT JOIN counts USING (ret_year, bin_no)
