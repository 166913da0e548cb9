-- Latest non-null value of each risk ratio, each column from its own latest month.
WITH r AS (SELECT DISTINCT * FROM risk_metrics)
SELECT CAST(arg_max(gnpa_pct, year * 100 + month) FILTER (WHERE gnpa_pct IS NOT NULL) AS DOUBLE) AS gnpa_pct,
       CAST(arg_max(nnpa_pct, year * 100 + month) FILTER (WHERE nnpa_pct IS NOT NULL) AS DOUBLE) AS nnpa_pct,
       CAST(arg_max(pcr_pct, year * 100 + month) FILTER (WHERE pcr_pct IS NOT NULL) AS DOUBLE) AS pcr_pct,
       CAST(arg_max(car_pct, year * 100 + month) FILTER (WHERE car_pct IS NOT NULL) AS DOUBLE) AS car_pct,
       CAST(arg_max(cost_of_funds, year * 100 + month) FILTER (WHERE cost_of_funds IS NOT NULL) AS DOUBLE) AS cost_of_funds
FROM r
