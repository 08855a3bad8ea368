WITH flags AS (
    SELECT policy_id IS NULL AS no_id,
           count(policy_id) OVER (PARTITION BY policy_id) > 1 AS reused,
           tiv_2012 IS NULL AS no_value,
           tiv_2012 <= 0 AS worthless,
           hu_site_deductible > hu_site_limit AS excessive
    FROM policies
)
SELECT unnest(['id_not_null', 'id_unique', 'value_not_null', 'value_positive', 'deductible_within_limit', 'any'])
           AS rule_name,
       unnest([count(*) FILTER (no_id), count(*) FILTER (reused), count(*) FILTER (no_value),
               count(*) FILTER (worthless), count(*) FILTER (excessive),
               count(*) FILTER (no_id OR reused OR no_value OR worthless OR excessive)]) AS n_violations,
       count(*) AS n_checked
FROM flags
