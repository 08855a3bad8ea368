SELECT created_at, unnest(['Great', 'Tax', 'Zolmavik', 'Quenoria', 'QZL']) AS term,
       unnest([folded LIKE '%great%', folded LIKE '%tax%', said LIKE '%Zolmavik%', said LIKE '%Quenoria%',
               said LIKE '%QZL%']) AS mentioned
FROM (
    SELECT DISTINCT item ->> 'id' AS id, item ->> 'created_at' AS created_at, item ->> 'text' AS said,
           translate(said, 'GREATX', 'greatx') AS folded
    FROM (SELECT unnest(answer -> '$.statuses[*]') AS item FROM {{fetched_json}} WHERE kind = 'posts_json')
)
