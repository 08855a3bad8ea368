SELECT DISTINCT o_custkey AS customer_id, l_partkey AS product_id
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL
