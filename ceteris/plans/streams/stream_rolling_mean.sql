SELECT event_type, last_day, count(*) AS n_events, count(*) / 7 AS daily_mean
FROM (SELECT event_type, ts::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS last_day FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
