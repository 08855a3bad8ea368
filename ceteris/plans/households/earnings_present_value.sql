SELECT household_id, count(earnings) AS n_waves, sum(pow(0.95, wave) * earnings) AS present_value
FROM (SELECT DISTINCT * FROM household_waves)
GROUP BY household_id
