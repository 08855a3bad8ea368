SELECT fetch_id, line_no, n[1] AS age, t[2] AS workclass, n[3] AS fnlwgt, t[4] AS education, n[5] AS education_num,
       t[6] AS marital_status, t[7] AS occupation, t[8] AS relationship, t[9] AS race, t[10] AS sex,
       n[11] AS capital_gain, n[12] AS capital_loss, n[13] AS work_hours, t[14] AS native_country, t[15] AS high_earner
FROM (
    SELECT *, [nullif(nullif(trim(field, ' '), ''), '?') FOR field IN string_split(line, ',')] AS t,
           [if(regexp_full_match(field, '[+-]?\d+'), try_cast(field AS INT), NULL) FOR field IN t] AS n
    FROM {{fetched_lines}} WHERE kind = 'census_csv'
)
WHERE len(t) = 15
