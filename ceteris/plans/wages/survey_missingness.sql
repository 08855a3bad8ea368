WITH flags AS (
    SELECT unnest(['all', if(college = 'college grad', college, 'other')]) AS group_name,
           COLUMNS(* EXCLUDE (worker_id)) IS NULL
    FROM workers
)
SELECT variable, group_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       n_missing / n_rows AS missing_rate
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (group_name)) INTO NAME variable VALUE missing)
GROUP BY variable, group_name
