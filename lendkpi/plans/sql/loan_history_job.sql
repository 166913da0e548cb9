-- Runs of equal deliveries of a loan and month, in order of extraction.
WITH d AS (SELECT DISTINCT * FROM loan_portfolio),
marked AS (
    SELECT *, row_number() OVER w = 1 OR row(product_type, disbursed_amount, outstanding_amount, status, customer_segment, geography,
               interest_rate, emi_amount, dpd_bucket)
           IS DISTINCT FROM lag(row(product_type, disbursed_amount, outstanding_amount, status, customer_segment, geography,
               interest_rate, emi_amount, dpd_bucket)) OVER w AS starts
    FROM d WINDOW w AS (PARTITION BY loan_id, year, month ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at, starts), extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY loan_id, year, month ORDER BY extracted_at)
