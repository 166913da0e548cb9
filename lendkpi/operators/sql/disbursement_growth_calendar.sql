-- Monthly disbursement with growth against the calendar month one and twelve months earlier.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
m AS (SELECT year, month, year * 12 + month AS t, ROUND(SUM(disbursed_amount) * 0.01, 2) AS dis FROM cur GROUP BY year, month),
l AS (SELECT m.*, a.dis AS pm, b.dis AS py FROM m LEFT JOIN m a ON a.t = m.t - 1 LEFT JOIN m b ON b.t = m.t - 12),
u AS (SELECT *, CAST((dis - pm) * 100 AS HUGEINT) AS nm, CAST(pm * 100 AS HUGEINT) AS dm,
                CAST((dis - py) * 100 AS HUGEINT) AS ny, CAST(py * 100 AS HUGEINT) AS dy FROM l)
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
       CAST(dis AS DOUBLE) AS disbursement_crores, CAST(pm AS DOUBLE) AS prev_month_dis, CAST(py AS DOUBLE) AS prev_year_dis,
       CASE WHEN dm = 0 THEN NULL ELSE CAST((CASE WHEN (nm < 0) <> (dm < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(nm) + abs(dm)) // (2 * abs(dm))) AS DOUBLE) / 100 END AS mom_growth_pct,
       CASE WHEN dy = 0 THEN NULL ELSE CAST((CASE WHEN (ny < 0) <> (dy < 0) THEN -1 ELSE 1 END) * ((2 * 10000 * abs(ny) + abs(dy)) // (2 * abs(dy))) AS DOUBLE) / 100 END AS yoy_growth_pct
FROM u
ORDER BY year, month
