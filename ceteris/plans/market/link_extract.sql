SELECT * FROM firm_links WHERE linktype IN ('LU', 'LC') AND linkprim IN ('P', 'C')
