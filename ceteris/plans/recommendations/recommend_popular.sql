WITH owns AS {{purchases}},
offers AS (
    SELECT * FROM (SELECT DISTINCT customer_id FROM owns), (SELECT product_id, count(*) AS n_owners FROM owns GROUP BY ALL)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY n_owners DESC, product_id))::INT AS place,
       product_id, n_owners
FROM offers ANTI JOIN owns USING (customer_id, product_id)
QUALIFY place <= 5
