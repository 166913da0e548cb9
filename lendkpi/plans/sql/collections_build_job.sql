-- Expected collections of current live loans at yearly rates, capped at 0.70 for NPA loans.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
e AS (
    SELECT *, CASE WHEN outstanding_amount IS NULL OR interest_rate IS NULL THEN NULL
                   WHEN outstanding_amount = 0 THEN 0.00
                   WHEN interest_rate = 0 THEN ROUND(CAST(outstanding_amount AS DECIMAL(38, 10)) / 36, 2)
                   ELSE ROUND(CAST(CAST(outstanding_amount AS DOUBLE) * (CAST(interest_rate AS DOUBLE) / 1200)
                        / (1 - pow(1 + CAST(interest_rate AS DOUBLE) / 1200, -36)) AS DECIMAL(38, 10)), 2) END AS emi
    FROM cur WHERE status IN ('Active', 'NPA')
),
d AS (
    SELECT *, CAST(CASE WHEN emi > 0 THEN emi ELSE ROUND(outstanding_amount * 0.035, 2) END AS DECIMAL(18, 2)) AS due,
           CASE year WHEN 2022 THEN 0.938 WHEN 2023 THEN 0.905 WHEN 2024 THEN 0.942 END AS yr
    FROM e
),
r AS (SELECT *, CASE WHEN status = 'NPA' AND yr > 0.70 THEN 0.70 ELSE yr END AS rate FROM d)
SELECT loan_id, month, year, CAST(due AS DOUBLE) AS amount_due,
       CAST(ROUND(due * rate, 2) AS DOUBLE) AS amount_collected,
       CAST(ROUND(rate, 4) AS DOUBLE) AS collection_efficiency
FROM r
