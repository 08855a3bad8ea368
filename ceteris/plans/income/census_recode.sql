WITH people AS (
    SELECT person_id, age, capital_gain, capital_loss, work_hours,
           trim(COLUMNS('^(education|marital_status|race|workclass|occupation|relationship|sex|high_earner)$'), ' ')
    FROM census WHERE COLUMNS(* EXCLUDE (fnlwgt, education_num, native_country)) IS NOT NULL
)
SELECT person_id,
       CASE WHEN education IN ('Masters', 'Doctorate', 'Prof-school') THEN 'Advanced'
            WHEN education IN ('Some-college', 'Assoc-acdm', 'Assoc-voc') THEN 'SomeCollege'
            WHEN education IN ('HS-grad', '12th') THEN 'HSgrad'
            WHEN education IN ('Preschool', '1st-4th', '5th-6th', '7th-8th', '9th', '10th', '11th') THEN 'HSdrop'
            ELSE education END AS education,
       CASE WHEN marital_status IN ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse') THEN 'Married'
            WHEN marital_status = 'Separated' THEN 'Divorced'
            WHEN marital_status = 'Never-married' THEN 'NeverMarried'
            ELSE marital_status END AS marital_status,
       CASE race WHEN 'Asian-Pac-Islander' THEN 'Asian' WHEN 'Amer-Indian-Eskimo' THEN 'Other' ELSE race END AS race,
       CASE WHEN workclass IN ('Self-emp-not-inc', 'Self-emp-inc') THEN 'SelfEmp'
            WHEN workclass IN ('Federal-gov', 'Local-gov', 'State-gov') THEN 'Gov'
            WHEN workclass IN ('Without-pay', 'Never-worked', '?') THEN 'Other'
            ELSE workclass END AS workclass,
       CASE WHEN occupation IN ('?', 'Craft-repair', 'Farming-fishing', 'Handlers-cleaners', 'Machine-op-inspct',
                                'Transport-moving') THEN 'BlueCollar'
            WHEN occupation IN ('Adm-clerical', 'Exec-managerial', 'Prof-specialty', 'Sales', 'Tech-support')
                THEN 'WhiteCollar'
            WHEN occupation IN ('Armed-Forces', 'Other-service', 'Priv-house-serv', 'Protective-serv') THEN 'Services'
            ELSE occupation END AS occupation,
       relationship, sex, age, capital_gain, capital_loss, work_hours, (high_earner = '>50K')::INT AS label,
       person_id % 5 = 0 AS is_test, if(is_test, NULL, (person_id % 3 + 3) % 3)::INT AS fold
FROM people
