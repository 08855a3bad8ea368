SELECT (row_number() OVER (ORDER BY co2 DESC, country))::INT AS place, country, obs_year, co2, co2_per_capita,
       gdp_per_capita, round_even(coalesce(COLUMNS('(.*_share_pct)'), 0), 1) AS '\1'
FROM {{emissions_clean_panel}}
WHERE obs_year = final_year AND co2 IS NOT NULL
QUALIFY place <= 12
