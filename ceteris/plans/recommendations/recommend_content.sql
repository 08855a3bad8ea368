SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY round(d.distance, 9), product_id))::INT AS place,
       product_id, if(d.distance < 1e-9, 0, d.distance) AS distance
FROM {{profile_distances}} d
QUALIFY place <= 5
