-- Company-wide collected over due per month across all collection rows.
WITH c AS (SELECT DISTINCT * FROM collections),
g AS (SELECT year, month, SUM(amount_due) AS due, SUM(amount_collected) AS coll FROM c GROUP BY year, month),
u AS (SELECT *, CAST(coll * 100 AS HUGEINT) AS n, CAST(due * 100 AS HUGEINT) AS d FROM g)
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       CAST(ROUND(due, 2) AS DOUBLE) AS total_due, CAST(ROUND(coll, 2) AS DOUBLE) AS total_collected,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS collection_efficiency_pct
FROM u
ORDER BY year, month
