SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY member_no))::INT AS event_no,
       item ->> 'date' AS event_date, item ->> 'description' AS description, item ->> 'lang' AS lang,
       item ->> 'category1' AS category1, item ->> 'category2' AS category2, item ->> 'granularity' AS granularity
FROM (
    SELECT fetch_id, unnest(json_keys(answer, '$.result')) AS member, unnest(answer -> '$.result.*') AS item,
           generate_subscripts(json_keys(answer, '$.result'), 1) AS member_no
    FROM {{fetched_json}} WHERE kind = 'chronicle_json'
)
WHERE member = 'event'
