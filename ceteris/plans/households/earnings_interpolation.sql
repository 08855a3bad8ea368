WITH waves AS (SELECT DISTINCT household_id, wave, earnings FROM household_waves),
known AS (SELECT * FROM waves WHERE earnings IS NOT NULL)
SELECT w.household_id, w.wave,
       coalesce(w.earnings, a.earnings + (b.earnings - a.earnings) * (w.wave - a.wave) / nullif(b.wave - a.wave, 0))
           AS earnings_filled,
       w.earnings IS NULL AND earnings_filled IS NOT NULL AS interpolated
FROM waves w
ASOF LEFT JOIN known a ON a.household_id = w.household_id AND a.wave <= w.wave
ASOF LEFT JOIN known b ON b.household_id = w.household_id AND b.wave >= w.wave
