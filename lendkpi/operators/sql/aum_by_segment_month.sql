-- Live balance per month and customer segment with its share of the month's AUM.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (SELECT year, month, customer_segment, COUNT(*) AS live_rows, SUM(outstanding_amount) AS bal
      FROM cur WHERE status IN ('Active', 'NPA') GROUP BY ALL),
u AS (SELECT *, CAST(bal * 100 AS HUGEINT) AS n, CAST(SUM(bal) OVER (PARTITION BY year, month) * 100 AS HUGEINT) AS d FROM m)
SELECT year, month, customer_segment, live_rows, CAST(ROUND(bal * 0.01, 2) AS DOUBLE) AS aum_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS share_pct
FROM u
ORDER BY year, month, customer_segment NULLS LAST
