-- Profit before tax, tax at 25% of a positive profit, profit after tax and net margin.
WITH p AS (SELECT DISTINCT * FROM profit_loss),
a AS (SELECT *, net_interest_income - opex - provisions AS pbt FROM p),
b AS (SELECT *, ROUND(greatest(pbt * 0.25, 0), 2) AS tax FROM a),
c AS (SELECT *, ROUND(pbt - tax, 2) AS pat_x, CAST(net_interest_income * 100 AS HUGEINT) AS d FROM b)
SELECT year, month, CAST(pbt AS DOUBLE) AS pbt, CAST(tax AS DOUBLE) AS tax, CAST(pat_x AS DOUBLE) AS pat,
       CASE WHEN d = 0 THEN 0.0 ELSE CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(pat_x * 100 AS HUGEINT) < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(CAST(pat_x * 100 AS HUGEINT)) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END END AS net_margin
FROM c
ORDER BY year, month
