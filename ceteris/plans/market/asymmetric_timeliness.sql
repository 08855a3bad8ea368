SELECT sample_name, term, estimate, std_error, estimate / std_error AS t_value,
       CASE WHEN abs(t_value) > 2.58 THEN '***' WHEN abs(t_value) > 1.96 THEN '**'
            WHEN abs(t_value) > 1.645 THEN '*' ELSE '' END AS stars,
       n_obs, n_firms, 1 - (1 - r2) * (n_obs - 1) / (n_obs - 4) AS adj_r2
FROM {{timeliness_fits}}
WHERE sample_name IN ('full', 'early', 'late')
