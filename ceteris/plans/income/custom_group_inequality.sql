WITH kept AS (
    SELECT (trim(native_country, ' '), trim(occupation, ' ')) AS grp, capital_gain, count(*) AS n_persons,
           sum(fnlwgt)::DOUBLE AS weight
    FROM census WHERE fnlwgt > 0 AND capital_gain >= 0
    GROUP BY ALL
), gaps AS (
    SELECT grp, sum(a.weight * b.weight * abs(a.capital_gain - b.capital_gain)) AS gap
    FROM kept a JOIN kept b USING (grp)
    GROUP BY grp HAVING max(a.capital_gain) > 0
)
SELECT grp[1] AS native_country, grp[2] AS occupation, capital_gain, n_persons,
       sum(weight) OVER so_far / sum(weight) OVER whole AS weight_share,
       sum(weight * capital_gain) OVER so_far / sum(weight * capital_gain) OVER whole AS gain_share,
       gap / (2 * sum(weight) OVER whole * sum(weight * capital_gain) OVER whole) AS gini
FROM kept JOIN gaps USING (grp)
WINDOW whole AS (PARTITION BY grp), so_far AS (PARTITION BY grp ORDER BY capital_gain)
