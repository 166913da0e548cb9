-- One amount due per live current loan: the stored instalment if positive, else 3.5% of the balance.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
)
SELECT loan_id, month, year,
       CAST(CASE WHEN emi_amount > 0 THEN emi_amount ELSE ROUND(outstanding_amount * 0.035, 2) END AS DOUBLE) AS amount_due
FROM cur
WHERE status IN ('Active', 'NPA')
