SELECT date_trunc('month', wall_time)::DATE AS month_start, dayofweek(wall_time)::INT AS weekday_no,
       count(*) AS n_events, floor(epoch(min(ts)))::BIGINT AS first_epoch,
       (month_start + INTERVAL 1 MONTH)::DATE AS next_month
FROM (SELECT ts, timezone('America/Chicago', timezone('UTC', ts)) AS wall_time FROM events WHERE ts IS NOT NULL)
GROUP BY month_start, weekday_no
