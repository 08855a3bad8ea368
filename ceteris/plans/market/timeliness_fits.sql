-- The model is fully interacted, so it equals one line for good news and one for bad news. A coefficient's
-- clustered variance sums, over firms, the square of the firm's total influence on it.
WITH samples AS (
    SELECT *, unnest(['full', if(fyear < 2020, 'early', 'late'), fyear::VARCHAR]) AS sample_name
    FROM {{earnings_return_panel}}
), lines AS (
    SELECT sample_name, bad_news, count(*) AS n, avg(ret) AS centre, regr_sxx(ep, ret) AS spread,
           regr_intercept(ep, ret) AS height, regr_slope(ep, ret) AS slope
    FROM samples GROUP BY ALL HAVING min(ret) < max(ret)
), influences AS (
    SELECT *, ep - height - slope * ret AS error, error * (ret - centre) / spread AS on_slope,
           error / n - centre * on_slope AS on_height
    FROM samples JOIN lines USING (sample_name, bad_news)
), sizes AS (
    SELECT sample_name, count(*) AS n_obs, count(DISTINCT gvkey) AS n_firms,
           1 - avg(error * error) / var_pop(ep) AS r2
    FROM influences GROUP BY ALL HAVING count(DISTINCT bad_news) = 2 AND n_obs >= 5 AND n_firms >= 2
), firms AS (
    SELECT sample_name, term, gvkey, sum(weight * if(is_slope, slope, height) / n) AS part,
           sum(weight * if(is_slope, on_slope, on_height)) AS influence
    FROM influences
    JOIN (VALUES ('intercept', false, 0, 1), ('bad_news', false, 0, -1), ('bad_news', false, 1, 1),
                 ('ret', true, 0, 1), ('bad_ret', true, 0, -1), ('bad_ret', true, 1, 1)
    ) contrasts (term, is_slope, bad_news, weight) USING (bad_news)
    GROUP BY ALL
)
SELECT sample_name, term, n_obs, n_firms, r2, sum(part) AS estimate,
       sqrt(sum(influence * influence * n_firms / (n_firms - 1) * (n_obs - 1) / (n_obs - 4))) AS std_error
FROM firms JOIN sizes USING (sample_name)
GROUP BY ALL
