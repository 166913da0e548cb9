-- Loans by booking quarter: disbursement, live balance, NPA share and write-offs.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
v AS (SELECT year, (month + 2) // 3 AS quarter, COUNT(DISTINCT loan_id) AS n_loans,
             SUM(disbursed_amount) AS dis,
             SUM(CASE WHEN status IN ('Active', 'NPA') THEN outstanding_amount ELSE 0 END) AS live,
             SUM(CASE WHEN status = 'NPA' THEN outstanding_amount ELSE 0 END) AS npa,
             SUM(CASE WHEN status = 'Written-off' THEN disbursed_amount ELSE 0 END) AS wo
      FROM cur GROUP BY ALL),
u AS (SELECT *, CAST(npa * 100 AS HUGEINT) AS n, CAST(live * 100 AS HUGEINT) AS d FROM v)
SELECT year, CAST(quarter AS INTEGER) AS quarter, n_loans,
       CAST(ROUND(dis * 0.01, 2) AS DOUBLE) AS disbursed_crores, CAST(ROUND(live * 0.01, 2) AS DOUBLE) AS live_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS npa_pct, CAST(ROUND(wo * 0.01, 2) AS DOUBLE) AS written_off_crores
FROM u
ORDER BY year, quarter
