SELECT policy_id, county, construction, tiv_2012 AS insured_value, tiv_2012 - tiv_2011 AS appreciation
FROM policies
WHERE tiv_2012 > (SELECT avg(tiv_2012) FROM policies) AND point_granularity BETWEEN 1 AND 4 AND line <> 'Commercial'
  AND (construction IN ('Masonry', 'Reinforced Masonry')
       OR translate(county, 'PORTCUNY', 'portcuny') LIKE 'port %county')
