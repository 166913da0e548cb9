-- Portfolio at risk at 30, 60 and 90 DPD and live balance in six DPD buckets per month.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (
    SELECT year, month,
           SUM(outstanding_amount) AS tot,
           SUM(CASE WHEN dpd_bucket >= 30 THEN outstanding_amount ELSE 0 END) AS p30,
           SUM(CASE WHEN dpd_bucket >= 60 THEN outstanding_amount ELSE 0 END) AS p60,
           SUM(CASE WHEN dpd_bucket >= 90 THEN outstanding_amount ELSE 0 END) AS p90,
           SUM(CASE WHEN dpd_bucket = 0 THEN outstanding_amount ELSE 0 END) AS b0,
           SUM(CASE WHEN dpd_bucket = 30 THEN outstanding_amount ELSE 0 END) AS b30,
           SUM(CASE WHEN dpd_bucket = 60 THEN outstanding_amount ELSE 0 END) AS b60,
           SUM(CASE WHEN dpd_bucket = 90 THEN outstanding_amount ELSE 0 END) AS b90,
           SUM(CASE WHEN dpd_bucket = 180 THEN outstanding_amount ELSE 0 END) AS b180,
           SUM(CASE WHEN dpd_bucket = 360 THEN outstanding_amount ELSE 0 END) AS b360
    FROM cur WHERE status IN ('Active', 'NPA') GROUP BY year, month
),
u AS (SELECT *, CAST(tot * 100 AS HUGEINT) AS d, CAST(p30 * 100 AS HUGEINT) AS n30,
             CAST(p60 * 100 AS HUGEINT) AS n60, CAST(p90 * 100 AS HUGEINT) AS n90 FROM m)
SELECT year, month,
       CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       CAST(ROUND(tot * 0.01, 2) AS DOUBLE) AS total_aum_crores,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n30 < 0) <> (d < 0) THEN -1 ELSE 1 END)
            * ((2 * 10000 * abs(n30) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS par_30_pct,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n60 < 0) <> (d < 0) THEN -1 ELSE 1 END)
            * ((2 * 10000 * abs(n60) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS par_60_pct,
       CASE WHEN d = 0 THEN NULL ELSE CAST((CASE WHEN (n90 < 0) <> (d < 0) THEN -1 ELSE 1 END)
            * ((2 * 10000 * abs(n90) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS par_90_pct,
       CAST(ROUND(b0 * 0.01, 2) AS DOUBLE) AS dpd_0_cr,
       CAST(ROUND(b30 * 0.01, 2) AS DOUBLE) AS dpd_30_cr,
       CAST(ROUND(b60 * 0.01, 2) AS DOUBLE) AS dpd_60_cr,
       CAST(ROUND(b90 * 0.01, 2) AS DOUBLE) AS dpd_90_cr,
       CAST(ROUND(b180 * 0.01, 2) AS DOUBLE) AS dpd_180_cr,
       CAST(ROUND(b360 * 0.01, 2) AS DOUBLE) AS dpd_360_cr
FROM u
ORDER BY year, month
