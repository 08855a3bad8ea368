SELECT try_cast(sample_name AS INT) AS fyear, estimate AS beta3, std_error, estimate / std_error AS t_value,
       estimate - 1.96 * std_error AS ci_low, estimate + 1.96 * std_error AS ci_high, n_obs, r2
FROM {{timeliness_fits}}
WHERE term = 'bad_ret' AND n_obs >= 50 AND fyear IS NOT NULL
