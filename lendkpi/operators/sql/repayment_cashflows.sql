-- Loan by loan: the balance owed before each of 36 level instalments gives its interest and principal.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
owed AS (
    SELECT product_type, CAST(outstanding_amount AS DOUBLE) AS p, CAST(coalesce(interest_rate, 0) AS DOUBLE) / 1200 AS i
    FROM cur WHERE status = 'Active'
),
paid AS (
    SELECT product_type, k, i, CASE WHEN i = 0 THEN p / 36 ELSE p * i / (1 - power(1 + i, -36)) END AS instalment,
           CASE WHEN i = 0 THEN 0 ELSE p * power(1 + i, k - 1) - p * i / (1 - power(1 + i, -36)) * (power(1 + i, k - 1) - 1) / i END AS before
    FROM owed CROSS JOIN range(1, 37) AS m(k)
),
last AS (SELECT max(year * 12 + month) AS t FROM loan_portfolio)
SELECT product_type, (t + k - 1) // 12 AS year, (t + k - 1) % 12 + 1 AS month,
       sum(instalment - i * before) / 100 AS principal_crores, sum(i * before) / 100 AS interest_crores
FROM paid CROSS JOIN last GROUP BY ALL
ORDER BY product_type NULLS LAST, year, month
