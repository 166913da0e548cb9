-- Collected over due by loan year and customer segment; collections joined to current loans.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
c AS (SELECT DISTINCT * FROM collections),
j AS (SELECT l.year, l.customer_segment, c.loan_id, c.amount_due, c.amount_collected
      FROM c JOIN cur l ON c.loan_id = l.loan_id AND c.month = l.month AND c.year = l.year),
g AS (SELECT year, customer_segment, COUNT(DISTINCT loan_id) AS loan_count,
             SUM(amount_due) AS due, SUM(amount_collected) AS coll FROM j GROUP BY ALL),
u AS (SELECT *, CAST(coll * 100 AS HUGEINT) AS n, CAST(due * 100 AS HUGEINT) AS d FROM g)
SELECT year, customer_segment, loan_count, CAST(ROUND(due, 2) AS DOUBLE) AS total_due,
       CAST(ROUND(coll, 2) AS DOUBLE) AS total_collected, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS collection_efficiency_pct
FROM u
ORDER BY year, collection_efficiency_pct DESC NULLS LAST, customer_segment NULLS LAST
