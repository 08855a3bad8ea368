SELECT item ->> '$.indicator.id' AS indicator_id, item ->> '$.country.value' AS country,
       item ->> 'countryiso3code' AS country_code, try_cast(item ->> 'date' AS INT) AS obs_year,
       try_cast(item ->> 'value' AS DOUBLE) AS obs_value
FROM (
    SELECT *, unnest(answer -> '$[1][*]') AS item, generate_subscripts(answer -> '$[1][*]', 1) AS item_no
    FROM {{fetched_json}} WHERE kind = 'indicator_json'
)
WHERE indicator_id IS NOT NULL AND country IS NOT NULL AND obs_value IS NOT NULL
  AND regexp_full_match(item ->> 'date', '\d{4}') AND obs_year >= 2015
QUALIFY row_number() OVER (
    PARTITION BY indicator_id, country, obs_year ORDER BY fetched_at DESC, fetch_id DESC, item_no DESC
) = 1
