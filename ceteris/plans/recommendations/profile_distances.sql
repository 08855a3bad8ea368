WITH owns AS {{purchases}},
products AS (
    SELECT p_partkey AS product_id,
           coalesce((p_size - avg(p_size) OVER ()) / nullif(stddev_samp(p_size) OVER (), 0), 0) AS x,
           coalesce((p_retailprice - avg(p_retailprice) OVER ()) / nullif(stddev_samp(p_retailprice) OVER (), 0), 0)
               AS y
    FROM part WHERE p_size IS NOT NULL AND isfinite(p_retailprice)
), profiles AS (SELECT customer_id, avg(x) AS x, avg(y) AS y FROM owns JOIN products USING (product_id) GROUP BY 1)
SELECT customer_id, product_id, distance
FROM profiles c
JOIN LATERAL (SELECT product_id, sqrt(pow(p.x - c.x, 2) + pow(p.y - c.y, 2)) AS distance FROM products p) ON true
ANTI JOIN owns USING (customer_id, product_id)
