WITH owns AS {{purchases}}
SELECT customer_id, product_id, count(*)::INT AS n_votes
FROM (SELECT n.customer_id, o.product_id FROM {{similar_customers}} n JOIN owns o ON o.customer_id = n.neighbour_id)
ANTI JOIN owns USING (customer_id, product_id)
GROUP BY ALL
