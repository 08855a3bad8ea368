SELECT * FROM fundamentals
WHERE datadate BETWEEN DATE '2014-01-01' AND DATE '2025-12-31'
  AND indfmt = 'INDL' AND consol = 'C' AND popsrc = 'D' AND datafmt = 'STD'
