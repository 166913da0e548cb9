-- Portfolio at risk per month, product and geography over live current rows.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (SELECT year, month, product_type, geography,
             SUM(outstanding_amount) AS tot,
             SUM(CASE WHEN dpd_bucket >= 30 THEN outstanding_amount ELSE 0 END) AS p30,
             SUM(CASE WHEN dpd_bucket >= 60 THEN outstanding_amount ELSE 0 END) AS p60,
             SUM(CASE WHEN dpd_bucket >= 90 THEN outstanding_amount ELSE 0 END) AS p90
      FROM cur WHERE status IN ('Active', 'NPA') GROUP BY ALL),
u AS (SELECT *, CAST(tot * 100 AS HUGEINT) AS d, CAST(p30 * 100 AS HUGEINT) AS n30,
             CAST(p60 * 100 AS HUGEINT) AS n60, CAST(p90 * 100 AS HUGEINT) AS n90 FROM m)
SELECT year, month, product_type, geography, CAST(ROUND(tot * 0.01, 2) AS DOUBLE) AS total_aum_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n30 < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n30) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS par_30_pct, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n60 < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n60) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS par_60_pct, CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n90 < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n90) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS par_90_pct
FROM u
ORDER BY year, month, product_type NULLS LAST, geography NULLS LAST
