-- The current loan rows, twelve columns in file order, as they read back from the CSV export.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
)
SELECT loan_id, month, year, product_type, disbursed_amount, outstanding_amount, status, customer_segment,
       geography, interest_rate, emi_amount, dpd_bucket
FROM cur
