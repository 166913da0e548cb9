-- Live balance and share of the live book by customer segment and by geography.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
live AS (SELECT * FROM cur WHERE status IN ('Active', 'NPA')),
g AS (
    SELECT 'customer_segment' AS dimension, customer_segment AS value, COUNT(*) AS loan_rows,
           SUM(outstanding_amount) AS bal FROM live GROUP BY customer_segment
    UNION ALL
    SELECT 'geography', geography, COUNT(*), SUM(outstanding_amount) FROM live GROUP BY geography
),
t AS (SELECT dimension, SUM(bal) AS total FROM g GROUP BY dimension),
u AS (SELECT g.*, CAST(bal * 100 AS HUGEINT) AS n, CAST(total * 100 AS HUGEINT) AS d FROM g JOIN t USING (dimension))
SELECT dimension, value, loan_rows, CAST(ROUND(bal * 0.01, 2) AS DOUBLE) AS balance_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS share_pct
FROM u
ORDER BY dimension, value NULLS LAST
