-- Stored PAT and net margin against the waterfall recomputed from the same P&L row.
WITH p AS (SELECT DISTINCT * FROM profit_loss),
a AS (SELECT *, net_interest_income - opex - provisions AS pbt FROM p),
b AS (SELECT *, ROUND(greatest(pbt * 0.25, 0), 2) AS tax FROM a),
c AS (SELECT *, ROUND(pbt - tax, 2) AS pat_x, CAST(net_interest_income * 100 AS HUGEINT) AS d FROM b),
e AS (SELECT *, CASE WHEN d = 0 THEN 0.0 ELSE CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(pat_x * 100 AS HUGEINT) < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(CAST(pat_x * 100 AS HUGEINT)) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END END AS margin_x FROM c)
SELECT year, month,
       CAST(pat AS DOUBLE) AS stored_pat, CAST(pat_x AS DOUBLE) AS expected_pat, pat = pat_x AS pat_matches,
       CAST(net_margin AS DOUBLE) AS stored_net_margin, margin_x AS expected_net_margin,
       CAST(net_margin AS DOUBLE) = margin_x AS margin_matches
FROM e
ORDER BY year, month
