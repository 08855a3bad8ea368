SELECT n.permno, n.namedt, count(*) AS n_returns, product(1 + m.ret) - 1 AS spell_ret,
       if(spell_ret < 0, 'loss', 'no loss') AS verdict
FROM (SELECT DISTINCT * FROM security_names) n
JOIN (SELECT DISTINCT * FROM stock_months WHERE ret IS NOT NULL) m
  ON m.permno = n.permno AND last_day(m.ret_date) BETWEEN last_day(n.namedt) AND last_day(n.nameenddt)
GROUP BY n.permno, n.namedt
