SELECT row_number() OVER (ORDER BY county NULLS LAST, tiv_2012 DESC NULLS LAST, policy_id NULLS LAST) AS serial_no,
       county, tiv_2012, policy_id
FROM policies
