WITH countries AS (SELECT DISTINCT * FROM emissions WHERE length(iso_code) = 3 AND obs_year >= 1990),
full_years AS (
    SELECT obs_year FROM countries GROUP BY obs_year
    HAVING count(population + gdp + co2 + co2_per_capita + coal_co2 + oil_co2 + gas_co2 + cement_co2 + flaring_co2)
           >= 100
)
SELECT country, obs_year, final_year, co2, co2_per_capita, gdp / nullif(population, 0) AS gdp_per_capita,
       100 * coal_co2 / total AS coal_share_pct, 100 * oil_co2 / total AS oil_share_pct,
       100 * gas_co2 / total AS gas_share_pct, 100 * cement_co2 / total AS cement_share_pct,
       100 * flaring_co2 / total AS flaring_share_pct, 100 * other_industry_co2 / total AS other_industry_share_pct
FROM (SELECT *, if(co2 > 0, co2, NULL) AS total, (SELECT max(obs_year) FROM full_years) AS final_year FROM countries)
WHERE obs_year <= final_year
