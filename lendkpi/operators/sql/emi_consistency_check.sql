-- Current loan rows whose stored instalment differs from the computed one by more than 0.01.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
e AS (SELECT loan_id, year, month, CAST(emi_amount AS DOUBLE) AS stored_emi, CASE WHEN outstanding_amount IS NULL OR interest_rate IS NULL THEN NULL
              WHEN outstanding_amount = 0 THEN 0.0
              WHEN interest_rate = 0 THEN CASE WHEN 36 = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(outstanding_amount * 100 AS HUGEINT) < 0) <> (36 < 0) THEN -1 ELSE 1 END) * ((2 * 1 * abs(CAST(outstanding_amount * 100 AS HUGEINT)) + abs(36)) // (2 * abs(36))) AS DOUBLE) / 100 END
              ELSE CAST(ROUND(CAST(CAST(outstanding_amount AS DOUBLE) * (CAST(interest_rate AS DOUBLE) / 1200)
                   / (1 - pow(1 + CAST(interest_rate AS DOUBLE) / 1200, -36)) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS expected_emi FROM cur)
SELECT * FROM e
WHERE stored_emi IS NOT NULL AND expected_emi IS NOT NULL
  AND abs(CAST(stored_emi AS DECIMAL(18, 2)) - CAST(expected_emi AS DECIMAL(18, 2))) > 0.01
