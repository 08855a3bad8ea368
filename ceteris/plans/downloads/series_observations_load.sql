SELECT url_decode(regexp_extract(url, '[?&]series_id=([^&#]*)', 1)) AS series_id,
       try_strptime(item ->> 'date', '%Y-%m-%d')::DATE AS obs_date,
       try_strptime(item ->> 'realtime_start', '%Y-%m-%d')::DATE AS vintage,
       try_cast(item ->> 'value' AS DOUBLE) AS obs_value
FROM (
    SELECT *, unnest(answer -> '$.observations[*]') AS item,
           generate_subscripts(answer -> '$.observations[*]', 1) AS item_no
    FROM {{fetched_json}} WHERE kind = 'series_json'
)
WHERE series_id <> '' AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, fetch_id DESC, item_no DESC) = 1
