SELECT fyear, count(*) AS n_obs, 100 * avg(bad_news) AS bad_news_pct FROM {{earnings_return_panel}} GROUP BY fyear
