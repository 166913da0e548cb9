-- Net NPA ratio of current loans after cumulative P&L provisions, per month.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (SELECT year, month,
             SUM(CASE WHEN status = 'NPA' THEN outstanding_amount ELSE 0 END) * 0.01 AS n_cr,
             SUM(outstanding_amount) * 0.01 AS l_cr
      FROM cur WHERE status IN ('Active', 'NPA') GROUP BY year, month),
p AS (SELECT DISTINCT * FROM profit_loss),
c AS (SELECT year, month,
             SUM(provisions) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_cr
      FROM p),
j AS (SELECT * FROM m JOIN c USING (year, month))
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       CAST(ROUND(n_cr, 2) AS DOUBLE) AS npa_crores,
       CAST(ROUND(p_cr, 2) AS DOUBLE) AS cumulative_provisions_cr,
       CASE WHEN CAST((l_cr - p_cr) * 10000 AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST((n_cr - p_cr) * 10000 AS HUGEINT) < 0) <> (CAST((l_cr - p_cr) * 10000 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(CAST((n_cr - p_cr) * 10000 AS HUGEINT)) + abs(CAST((l_cr - p_cr) * 10000 AS HUGEINT))) // (2 * abs(CAST((l_cr - p_cr) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS net_npa_pct
FROM j
ORDER BY year, month
