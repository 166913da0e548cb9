-- Collection rows whose loan and month match no loan row.
SELECT c.loan_id, c.year, c.month, COUNT(*) AS n_rows, CAST(ROUND(SUM(c.amount_due), 2) AS DOUBLE) AS total_due
FROM collections c
WHERE NOT EXISTS (SELECT 1 FROM loan_portfolio l
                  WHERE l.loan_id = c.loan_id AND l.month = c.month AND l.year = c.year)
GROUP BY c.loan_id, c.year, c.month
ORDER BY c.loan_id, c.year, c.month
