-- Distinct collections rows whose loan and month match a loan row.
SELECT DISTINCT c.* FROM collections c
WHERE EXISTS (SELECT 1 FROM loan_portfolio l WHERE l.loan_id = c.loan_id AND l.month = c.month AND l.year = c.year)
