WITH people AS (
    SELECT * REPLACE (
        CASE WHEN marital_status LIKE 'Married-%' THEN 'Married'
             WHEN marital_status = 'Never-married' THEN 'Never-Married' ELSE 'Other' END AS marital_status,
        if(race IN ('White', 'Black'), race, 'Other') AS race
    ), person_id::BIGINT % 5 = 0 AS is_test
    FROM (SELECT trim(COLUMNS(*)::VARCHAR, ' ') FROM census) WHERE COLUMNS(*) <> '?'
), answers AS (
    UNPIVOT people ON workclass, education, marital_status, occupation, relationship, race, sex
    INTO NAME factor VALUE answer
), levels AS (
    SELECT factor, answer AS category FROM answers WHERE NOT is_test GROUP BY factor, answer
    QUALIFY answer > min(answer) OVER (PARTITION BY factor)
), cells AS (
    SELECT is_test, factor || '=' || category AS term, (answer = category)::DOUBLE AS x
    FROM answers JOIN levels USING (factor)
    UNION ALL
    SELECT is_test, term, x::DOUBLE
    FROM (UNPIVOT people ON age, capital_gain, capital_loss, work_hours INTO NAME term VALUE x)
)
SELECT term, avg(x) FILTER (NOT is_test) AS train_mean, stddev_samp(x) FILTER (NOT is_test) AS train_sd,
       (avg(x) FILTER (is_test) - train_mean) / nullif(train_sd, 0) AS test_mean
FROM cells
GROUP BY term
