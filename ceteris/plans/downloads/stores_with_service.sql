SELECT item ->> '$.store.storeNumber' AS store_number, item ->> '$.store.address.street' AS street,
       item ->> '$.store.address.city' AS city, json_array_length(item, '$.store.serviceIndicators')::INT AS n_services
FROM (
    SELECT *, unnest(answer -> '$.results[*]') AS item, generate_subscripts(answer -> '$.results[*]', 1) AS item_no
    FROM {{fetched_json}} WHERE kind = 'stores_json'
)
WHERE store_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY fetched_at DESC, fetch_id DESC, item_no DESC) = 1
    AND list_contains(item ->> '$.store.serviceIndicators[*].code', 'fs')
