WITH kept AS (SELECT * FROM policies WHERE tiv_2011 > 0 OR tiv_2011 IS NULL)
SELECT policy_id, tiv_2011, tiv_2012, if(tiv_2012 < hu_site_limit, tiv_2012, hu_site_limit) AS hu_site_limit,
       if(tiv_2012 < kept.hu_site_limit, 'capped', 'none') AS review
FROM kept
UNION ALL SELECT policy_id, NULL, tiv_2012, NULL, 'renewal' FROM kept WHERE line = 'Commercial'
UNION ALL SELECT 'TEMPLATE', NULL, NULL, NULL, 'none'
