SELECT fetch_id, line_no, x[1] AS crim, x[2] AS zn, x[3] AS indus, x[4] AS chas, x[5] AS nox, x[6] AS rm, x[7] AS age,
       x[8] AS dis, x[9] AS rad, x[10] AS tax, x[11] AS ptratio, x[12] AS b, x[13] AS lstat, x[14] AS medv
FROM (
    SELECT *, [
        if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field AS DOUBLE), NULL)
        FOR field IN regexp_extract_all(line, '[^ \t]+')
    ] AS x
    FROM {{fetched_lines}} WHERE kind = 'housing_txt'
)
WHERE len(x) = 14
