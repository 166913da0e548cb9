-- Yearly sums of the P&L lines over distinct months, with cost to income and net margin.
WITH p AS (SELECT DISTINCT * FROM profit_loss),
y AS (SELECT year, COUNT(*) AS months, SUM(net_interest_income) AS nii, SUM(opex) AS opex,
             SUM(provisions) AS prov, SUM(pat) AS pat FROM p GROUP BY year),
u AS (SELECT *, CAST(nii * 100 AS HUGEINT) AS d, CAST(opex * 100 AS HUGEINT) AS no, CAST(pat * 100 AS HUGEINT) AS np FROM y)
SELECT year, months, CAST(nii AS DOUBLE) AS nii_crores, CAST(opex AS DOUBLE) AS opex_crores,
       CAST(prov AS DOUBLE) AS provisions_crores, CAST(pat AS DOUBLE) AS pat_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (no < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(no) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS cost_to_income_pct, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (np < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(np) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS net_margin_pct
FROM u
ORDER BY year
