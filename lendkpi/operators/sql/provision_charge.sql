-- Monthly provisions as the yearly ratio of net interest income.
WITH p AS (SELECT DISTINCT * FROM profit_loss)
SELECT year, month,
       CAST(ROUND(net_interest_income * CASE year WHEN 2022 THEN 0.12 WHEN 2023 THEN 0.19
                                                  WHEN 2024 THEN 0.13 END, 2) AS DOUBLE) AS provisions
FROM p
ORDER BY year, month
