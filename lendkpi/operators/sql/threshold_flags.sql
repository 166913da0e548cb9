-- Months flagged for gross NPA above 5%, cost-to-income outside 35-45% or coverage outside 55-70%.
WITH r AS (SELECT DISTINCT year, month, gnpa_pct, pcr_pct FROM risk_metrics),
p AS (SELECT DISTINCT year, month, opex, net_interest_income FROM profit_loss),
c AS (SELECT year, month,
             CASE WHEN net_interest_income = 0 THEN NULL ELSE
             CAST((CASE WHEN (opex < 0) <> (net_interest_income < 0) THEN -1 ELSE 1 END)
                  * ((2 * 10000 * abs(CAST(opex * 100 AS HUGEINT)) + abs(CAST(net_interest_income * 100 AS HUGEINT)))
                     // (2 * abs(CAST(net_interest_income * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) / 100 END AS cti
      FROM p),
j AS (SELECT * FROM r FULL OUTER JOIN c USING (year, month))
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       CAST(gnpa_pct AS DOUBLE) AS gnpa_pct, CAST(cti AS DOUBLE) AS cost_to_income_pct, CAST(pcr_pct AS DOUBLE) AS pcr_pct,
       gnpa_pct > 5 AS gnpa_stress, (cti < 35 OR cti > 45) AS cti_outside, (pcr_pct < 55 OR pcr_pct > 70) AS pcr_outside
FROM j
ORDER BY year, month
