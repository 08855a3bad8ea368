WITH scaled AS (
    SELECT policy_id, tiv_2012, ln(tiv_2012) AS log_value,
           (log_value - min(log_value) OVER ()) / nullif(max(log_value) OVER () - min(log_value) OVER (), 0) AS min_max,
           (log_value - avg(log_value) OVER ()) / nullif(stddev_samp(log_value) OVER (), 0) AS z_score,
           1 + 10 * (rank() OVER (ORDER BY tiv_2012) - 1) // count(*) OVER () AS quantile_bin
    FROM policies WHERE tiv_2012 > 0
)
SELECT policy_id, tiv_2012, log_value, z_score, min_max, 1 / (1 + exp(-z_score)) AS sigmoid_z,
       3 * tanh(z_score) AS tanh_z, if(min_max = 1, 10, 1 + floor(10 * min_max))::INT AS width_bin,
       quantile_bin::INT AS quantile_bin
FROM scaled
