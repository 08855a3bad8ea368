SELECT variable, count(x) AS n_obs, avg(x) AS mean, stddev_samp(x) AS sd,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM (VALUES ('ep'), ('ret'), ('bad_news'), ('bad_ret')) variables (variable)
LEFT JOIN (
    SELECT unnest(['ep', 'ret', 'bad_news', 'bad_ret']) AS variable, unnest([ep, ret, bad_news, bad_ret]) AS x
    FROM {{earnings_return_panel}}
) USING (variable)
GROUP BY variable
