WITH counted AS (
    SELECT DISTINCT item ->> 'id' AS id, try_strptime(item ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') AS created,
           item ->> 'text' AS said, translate(said, 'GREATX', 'greatx') AS folded
    FROM (SELECT fetched_at, unnest(answer -> '$.statuses[*]') AS item FROM {{fetched_json}} WHERE kind = 'posts_json')
    WHERE fetched_at >= created AND fetched_at < created + INTERVAL 24 HOUR
)
SELECT post_date, term, count(*) FILTER (mentioned) AS n_matching, count(*) AS n_posts
FROM (
    SELECT created::DATE AS post_date, unnest(['Great', 'Tax', 'Zolmavik', 'Quenoria', 'QZL']) AS term,
           unnest([folded LIKE '%great%', folded LIKE '%tax%', said LIKE '%Zolmavik%', said LIKE '%Quenoria%',
                   said LIKE '%QZL%']) AS mentioned
    FROM counted
)
WHERE post_date + INTERVAL 48 HOUR <= (SELECT max(created) FROM counted)
GROUP BY ALL
