-- Monthly and annualised net interest margin on the same month's unrounded live balance.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (SELECT year, month, SUM(outstanding_amount) * 0.01 AS a FROM cur
      WHERE status IN ('Active', 'NPA') GROUP BY year, month),
p AS (SELECT DISTINCT * FROM profit_loss),
u AS (SELECT p.year, p.month, p.net_interest_income, m.a,
             CAST(p.net_interest_income * 10000 AS HUGEINT) AS n, CAST(m.a * 10000 AS HUGEINT) AS d
      FROM p JOIN m ON p.year = m.year AND p.month = m.month)
SELECT year, month,
       CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       CAST(net_interest_income AS DOUBLE) AS nii_crores,
       CAST(ROUND(a, 2) AS DOUBLE) AS aum_crores,
       CASE WHEN d = 0 THEN NULL ELSE
           CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                * ((2 * 1000000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 10000 END AS nim_monthly_pct,
       CASE WHEN d = 0 THEN NULL ELSE
           CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                * ((2 * 120000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS nim_annualised_pct
FROM u
ORDER BY year, month
