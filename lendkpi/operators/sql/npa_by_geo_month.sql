-- NPA balance, gross NPA ratio and share of the month's NPA per month and geography.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (SELECT year, month, geography, SUM(outstanding_amount) AS live,
             SUM(CASE WHEN status = 'NPA' THEN outstanding_amount ELSE 0 END) AS npa
      FROM cur WHERE status IN ('Active', 'NPA') GROUP BY ALL),
u AS (SELECT *, SUM(npa) OVER (PARTITION BY year, month) AS month_npa FROM m),
v AS (SELECT *, CAST(npa * 100 AS HUGEINT) AS n, CAST(live * 100 AS HUGEINT) AS d,
             CAST(month_npa * 100 AS HUGEINT) AS dm FROM u)
SELECT year, month, geography, CAST(ROUND(npa * 0.01, 2) AS DOUBLE) AS npa_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS gnpa_pct, CASE WHEN dm = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (dm < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(dm)) // (2 * abs(dm))) AS DOUBLE) / 100 END AS npa_share_pct
FROM v
ORDER BY year, month, geography NULLS LAST
