-- Loan keys delivered more than once, with row and version counts.
SELECT loan_id, year, month, COUNT(*) AS n_rows, COUNT(DISTINCT extracted_at) AS n_versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM loan_portfolio
GROUP BY loan_id, year, month
HAVING COUNT(*) > 1
