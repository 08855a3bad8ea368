SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY n_votes DESC, product_id))::INT AS place,
       product_id, n_votes
FROM {{neighbour_votes}}
QUALIFY place <= 5
