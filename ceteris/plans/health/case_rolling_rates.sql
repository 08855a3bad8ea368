WITH daily AS (
    SELECT area_id, report_date, confirmed - lag(confirmed) OVER area AS new_cases,
           deaths - lag(deaths) OVER area AS new_deaths, new_deaths / nullif(new_cases, 0) AS fatality_rate
    FROM {{stream_case_upsert}}
    WINDOW area AS (PARTITION BY area_id ORDER BY report_date)
)
SELECT *, if(count(new_cases) OVER around = 7, avg(new_cases) OVER around, NULL) AS cases_avg7,
       if(count(fatality_rate) OVER around = 7, avg(fatality_rate) OVER around, NULL) AS fatality_avg7
FROM daily
WINDOW around AS (PARTITION BY area_id ORDER BY report_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
