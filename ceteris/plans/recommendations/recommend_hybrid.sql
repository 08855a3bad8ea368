SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS place,
       product_id, score, n_votes, distance
FROM (
    SELECT customer_id, product_id, distance, coalesce(n_votes, 0) AS n_votes,
           (coalesce(n_votes, 0) / 10 + coalesce(1 / (1 + round(distance, 9)), 0)) / 2 AS score
    FROM {{neighbour_votes}} FULL JOIN {{profile_distances}} USING (customer_id, product_id)
)
QUALIFY place <= 5
