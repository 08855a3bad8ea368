SELECT county, line, count(*) AS n_rows, count(tiv_2012) AS n_valued, count(DISTINCT policy_id) AS n_policies,
       avg(tiv_2012) AS mean_value, min(tiv_2012) AS min_value, max(tiv_2012) AS max_value,
       coalesce(sum(tiv_2012), 0) AS total_value, avg(tiv_2012 - tiv_2011) AS mean_change
FROM policies
GROUP BY county, line
