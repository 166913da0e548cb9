-- Collected amounts recomputed from the stored rate, clamped to [0, 1] and capped at 0.70 for NPA loans.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
c AS (SELECT DISTINCT * FROM collections),
j AS (SELECT c.*, l.status FROM c LEFT JOIN cur l
      ON c.loan_id = l.loan_id AND c.month = l.month AND c.year = l.year),
r AS (SELECT *, CASE WHEN collection_efficiency IS NULL THEN NULL
                     WHEN collection_efficiency < 0 THEN 0
                     WHEN collection_efficiency > 1 THEN 1
                     ELSE collection_efficiency END AS r0 FROM j),
s AS (SELECT *, CASE WHEN status = 'NPA' AND r0 > 0.70 THEN 0.70 ELSE r0 END AS rate FROM r)
SELECT loan_id, month, year,
       CAST(amount_due AS DOUBLE) AS amount_due,
       CAST(ROUND(amount_due * rate, 2) AS DOUBLE) AS amount_collected,
       CAST(ROUND(rate, 4) AS DOUBLE) AS collection_efficiency
FROM s
