-- Rows and balance of current loans by stored status and DPD bucket.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
)
SELECT status, dpd_bucket, COUNT(*) AS n_rows, CAST(ROUND(SUM(outstanding_amount) * 0.01, 2) AS DOUBLE) AS balance_crores
FROM cur
GROUP BY status, dpd_bucket
ORDER BY status NULLS LAST, dpd_bucket NULLS LAST
