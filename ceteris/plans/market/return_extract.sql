SELECT * FROM stock_months WHERE ret_date BETWEEN DATE '2014-01-01' AND DATE '2025-12-31'
