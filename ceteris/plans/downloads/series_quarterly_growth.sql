WITH means AS (
    SELECT series_id, date_trunc('quarter', obs_date) AS opening, avg(obs_value) AS mean_value
    FROM {{series_observations_load}} GROUP BY ALL
), quarters AS (
    SELECT series_id, unnest(range(min(opening), max(opening), INTERVAL 3 MONTH)) AS opening
    FROM means GROUP BY series_id
), rates AS (
    SELECT *, mean_value / nullif(lag(mean_value) OVER (PARTITION BY series_id ORDER BY opening), 0) - 1 AS rate
    FROM quarters LEFT JOIN means USING (series_id, opening)
)
SELECT series_id, last_day(opening + INTERVAL 2 MONTH) AS quarter_end, mean_value,
       if(abs(rate) < 1e-12, 0, rate) AS growth, if(abs(excess) < 1e-12, 0, excess) AS demeaned_growth
FROM (SELECT *, rate - avg(rate) OVER (PARTITION BY series_id) AS excess FROM rates)
