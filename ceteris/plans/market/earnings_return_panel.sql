WITH years AS (
    SELECT r.*, f.epspx, f.prcc_f, f.ajex
    FROM {{fiscal_year_returns}} r JOIN {{firm_years_linked}} f USING (gvkey, fyear)
), unclipped AS (
    SELECT y.gvkey, y.fyear, y.permno, y.datadate, p.prcc_f AS prcc_lag,
           y.epspx / (p.prcc_f * y.ajex / p.ajex) AS ep, y.annual_ret AS ret
    FROM years y JOIN years p ON p.gvkey = y.gvkey AND p.fyear = y.fyear - 1
    WHERE y.fyear BETWEEN 2015 AND 2025 AND y.ajex <> 0 AND p.ajex <> 0
), clipped AS (
    SELECT * REPLACE (
        least(greatest(ep, quantile_cont(ep, 0.01) OVER ()), quantile_cont(ep, 0.99) OVER ()) AS ep,
        least(greatest(ret, quantile_cont(ret, 0.01) OVER ()), quantile_cont(ret, 0.99) OVER ()) AS ret
    )
    FROM unclipped
)
SELECT *, (ret < 0)::INT AS bad_news, least(ret, 0) AS bad_ret FROM clipped
