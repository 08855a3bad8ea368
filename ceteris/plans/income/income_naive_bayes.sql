WITH people AS {{census_recode}},
classes AS (SELECT label AS class, count(*) AS size FROM people WHERE NOT is_test GROUP BY label),
answers AS (
    UNPIVOT people ON education, marital_status, race, workclass, occupation, relationship, sex
    INTO NAME factor VALUE answer
), numbers AS (UNPIVOT people ON age, capital_gain, capital_loss, work_hours INTO NAME measure VALUE x),
counts AS (SELECT label AS class, factor, answer, count(*) AS n FROM answers WHERE NOT is_test GROUP BY ALL),
normals AS (
    SELECT label AS class, measure, avg(x) AS mean, stddev_samp(x) AS sd FROM numbers WHERE NOT is_test
    GROUP BY label, measure
    QUALIFY count(*) FILTER (sd > 0) OVER (PARTITION BY measure) = 2
), possible AS (
    SELECT person_id, class, ln(size) + sum(ln(n / size)) AS from_levels
    FROM answers JOIN counts USING (factor, answer) JOIN classes USING (class)
    GROUP BY person_id, class, size HAVING count(*) = 7
), densities AS (
    SELECT person_id, class, sum(-ln(sd) - pow((x - mean) / sd, 2) / 2) AS from_numbers
    FROM numbers JOIN normals USING (measure) GROUP BY ALL
), scores AS (
    SELECT person_id, class, from_levels + coalesce(from_numbers, 0) AS score,
           exp(score - max(score) OVER (PARTITION BY person_id)) AS weight
    FROM possible LEFT JOIN densities USING (person_id, class)
)
SELECT person_id, label, if(p < 1e-12, 0, p) AS probability, (p > 0.5)::INT AS predicted
FROM people
LEFT JOIN (SELECT person_id, sum(class * weight) / sum(weight) AS p FROM scores GROUP BY 1) USING (person_id)
WHERE is_test
