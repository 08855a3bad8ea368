SELECT 1 AS stage, dataset, n_rows FROM {{market_data_pull}}
UNION ALL SELECT 2, 'firm_years_linked', count(*) FROM {{firm_years_linked}}
UNION ALL SELECT 3, 'fiscal_year_returns', count(*) FROM {{fiscal_year_returns}}
UNION ALL SELECT 4, 'earnings_return_panel', count(*) FROM {{earnings_return_panel}}
UNION ALL SELECT 5, 'panel_descriptives', count(*) FROM {{panel_descriptives}}
UNION ALL SELECT 5, 'bad_news_by_year', count(*) FROM {{bad_news_by_year}}
UNION ALL SELECT 6, 'asymmetric_timeliness', count(*) FROM {{asymmetric_timeliness}}
UNION ALL SELECT 6, 'yearly_timeliness', count(*) FROM {{yearly_timeliness}}
