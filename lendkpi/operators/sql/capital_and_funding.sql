-- Capital adequacy per month, whether it meets the 15% minimum, and cost of funds.
WITH r AS (SELECT DISTINCT * FROM risk_metrics)
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period, CAST(car_pct AS DOUBLE) AS car_pct, car_pct >= 15 AS meets_min_car,
       CAST(cost_of_funds AS DOUBLE) AS cost_of_funds
FROM r
ORDER BY year, month
