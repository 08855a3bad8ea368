SELECT try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')::DATE AS post_date, term, count(*) AS n_matching
FROM {{post_topics}}
WHERE mentioned AND post_date IS NOT NULL
GROUP BY ALL
