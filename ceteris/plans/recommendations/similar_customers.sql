WITH owns AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS size FROM {{purchases}}),
pairs AS (
    SELECT a.customer_id, b.customer_id AS neighbour_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM owns a JOIN owns b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
    GROUP BY a.customer_id, b.customer_id, a.size, b.size
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, neighbour_id))::INT AS place,
       neighbour_id, similarity
FROM pairs
QUALIFY place <= 10
