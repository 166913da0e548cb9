-- Eleven headline figures, each the latest non-null value of its KPI column, plus the unweighted mean collection efficiency.
WITH a AS (
    WITH cur AS (
        SELECT * FROM loan_portfolio
        QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
    )
    SELECT year, month,
           CAST(ROUND(SUM(outstanding_amount) * 0.01, 2) AS DOUBLE) AS aum_crores,
           CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period
    FROM cur
    WHERE status IN ('Active', 'NPA')
    GROUP BY year, month
),
n AS (
    WITH cur AS (
        SELECT * FROM loan_portfolio
        QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
    ),
    risk AS (SELECT DISTINCT * FROM risk_metrics),
    m AS (
        SELECT year, month,
               CAST(SUM(CASE WHEN status = 'NPA' THEN outstanding_amount ELSE 0 END) * 100 AS HUGEINT) AS n,
               CAST(SUM(outstanding_amount) * 100 AS HUGEINT) AS d
        FROM cur WHERE status IN ('Active', 'NPA') GROUP BY year, month
    )
    SELECT year, month,
           CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
           CAST(gnpa_pct AS DOUBLE) AS gnpa_pct,
           CAST(nnpa_pct AS DOUBLE) AS nnpa_pct,
           CAST(pcr_pct AS DOUBLE) AS pcr_pct,
           CASE WHEN d = 0 THEN NULL ELSE
               CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                    * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS portfolio_gnpa_pct
    FROM risk LEFT JOIN m USING (year, month)
),
ni AS (
    WITH cur AS (
        SELECT * FROM loan_portfolio
        QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
    ),
    m AS (SELECT year, month, SUM(outstanding_amount) * 0.01 AS a FROM cur
          WHERE status IN ('Active', 'NPA') GROUP BY year, month),
    p AS (SELECT DISTINCT * FROM profit_loss),
    u AS (SELECT p.year, p.month, p.net_interest_income, m.a,
                 CAST(p.net_interest_income * 10000 AS HUGEINT) AS n, CAST(m.a * 10000 AS HUGEINT) AS d
          FROM p JOIN m ON p.year = m.year AND p.month = m.month)
    SELECT year, month,
           CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
           CAST(net_interest_income AS DOUBLE) AS nii_crores,
           CAST(ROUND(a, 2) AS DOUBLE) AS aum_crores,
           CASE WHEN d = 0 THEN NULL ELSE
               CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                    * ((2 * 1000000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 10000 END AS nim_monthly_pct,
           CASE WHEN d = 0 THEN NULL ELSE
               CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                    * ((2 * 120000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS nim_annualised_pct
    FROM u
),
c AS (
    WITH p AS (SELECT DISTINCT * FROM profit_loss),
    u AS (SELECT *, CAST(opex * 100 AS HUGEINT) AS n, CAST(net_interest_income * 100 AS HUGEINT) AS d FROM p)
    SELECT year, month,
           CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
           CAST(net_interest_income AS DOUBLE) AS nii_crores,
           CAST(opex AS DOUBLE) AS opex_crores,
           CAST(provisions AS DOUBLE) AS provisions_crores,
           CAST(pat AS DOUBLE) AS pat_crores,
           CAST(net_margin AS DOUBLE) AS net_margin_pct,
           CASE WHEN d = 0 THEN NULL ELSE
               CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                    * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS cost_to_income_pct
    FROM u
),
p AS (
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
),
g AS (
    WITH cur AS (
        SELECT * FROM loan_portfolio
        QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
    ),
    m AS (SELECT year, month, ROUND(SUM(disbursed_amount) * 0.01, 2) AS dis FROM cur GROUP BY year, month),
    l AS (SELECT *, lag(dis, 1) OVER (ORDER BY year, month) AS pm,
                    lag(dis, 12) OVER (ORDER BY year, month) AS py FROM m),
    u AS (SELECT *, CAST((dis - pm) * 100 AS HUGEINT) AS nm, CAST(pm * 100 AS HUGEINT) AS dm,
                    CAST((dis - py) * 100 AS HUGEINT) AS ny, CAST(py * 100 AS HUGEINT) AS dy FROM l)
    SELECT year, month,
           CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
           CAST(dis AS DOUBLE) AS disbursement_crores,
           CAST(pm AS DOUBLE) AS prev_month_dis,
           CAST(py AS DOUBLE) AS prev_year_dis,
           CASE WHEN dm = 0 THEN NULL ELSE CAST((CASE WHEN (nm < 0) <> (dm < 0) THEN -1 ELSE 1 END)
                * ((2 * 10000 * abs(nm) + abs(dm)) // (2 * abs(dm))) AS DOUBLE) / 100 END AS mom_growth_pct,
           CASE WHEN dy = 0 THEN NULL ELSE CAST((CASE WHEN (ny < 0) <> (dy < 0) THEN -1 ELSE 1 END)
                * ((2 * 10000 * abs(ny) + abs(dy)) // (2 * abs(dy))) AS DOUBLE) / 100 END AS yoy_growth_pct
    FROM u
),
pc AS (
    WITH p AS (SELECT DISTINCT * FROM profit_loss),
    c AS (SELECT year, month, provisions,
                 SUM(provisions) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
          FROM p),
    r AS (SELECT DISTINCT * FROM risk_metrics)
    SELECT year, month,
           CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period,
           CAST(gnpa_pct AS DOUBLE) AS gnpa_pct,
           CAST(nnpa_pct AS DOUBLE) AS nnpa_pct,
           CAST(pcr_pct AS DOUBLE) AS pcr_from_metrics,
           CAST(provisions AS DOUBLE) AS monthly_provisions_cr,
           CAST(ROUND(cum, 2) AS DOUBLE) AS cumulative_provisions_cr
    FROM r JOIN c USING (year, month)
),
m AS (
    WITH ce AS (
        WITH cur AS (
            SELECT * FROM loan_portfolio
            QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
        ),
        c AS (SELECT DISTINCT * FROM collections),
        j AS (
            SELECT l.year, l.product_type, l.geography, c.loan_id, c.amount_due, c.amount_collected
            FROM c JOIN cur l ON c.loan_id = l.loan_id AND c.month = l.month AND c.year = l.year
        ),
        g AS (
            SELECT year, product_type, geography, COUNT(DISTINCT loan_id) AS loan_count,
                   SUM(amount_due) AS due, SUM(amount_collected) AS coll
            FROM j GROUP BY year, product_type, geography
        ),
        u AS (SELECT *, CAST(coll * 100 AS HUGEINT) AS n, CAST(due * 100 AS HUGEINT) AS d FROM g)
        SELECT year, product_type, geography, loan_count,
               CAST(ROUND(due, 2) AS DOUBLE) AS total_due,
               CAST(ROUND(coll, 2) AS DOUBLE) AS total_collected,
               CASE WHEN d = 0 THEN NULL ELSE
                   CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
                        * ((2 * 10000 * abs(n) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS collection_efficiency_pct
        FROM u
    ),
    s AS (SELECT SUM(CAST(collection_efficiency_pct AS DECIMAL(20, 2))) * 100 AS tot,
                 COUNT(collection_efficiency_pct) AS n FROM ce)
    SELECT CASE WHEN n = 0 THEN NULL ELSE
           CAST((CASE WHEN tot < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(tot AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 END
           AS collection_eff_avg_pct
    FROM s
)
SELECT
    (SELECT arg_max(aum_crores, year * 100 + month) FILTER (WHERE aum_crores IS NOT NULL) FROM a) AS aum_latest_crores,
    (SELECT arg_max(gnpa_pct, year * 100 + month) FILTER (WHERE gnpa_pct IS NOT NULL) FROM n) AS gnpa_latest_pct,
    (SELECT arg_max(nnpa_pct, year * 100 + month) FILTER (WHERE nnpa_pct IS NOT NULL) FROM n) AS nnpa_latest_pct,
    (SELECT collection_eff_avg_pct FROM m) AS collection_eff_avg_pct,
    (SELECT arg_max(nim_annualised_pct, year * 100 + month) FILTER (WHERE nim_annualised_pct IS NOT NULL) FROM ni) AS nim_annualised_pct,
    (SELECT arg_max(cost_to_income_pct, year * 100 + month) FILTER (WHERE cost_to_income_pct IS NOT NULL) FROM c) AS cti_latest_pct,
    (SELECT arg_max(par_30_pct, year * 100 + month) FILTER (WHERE par_30_pct IS NOT NULL) FROM p) AS par30_latest_pct,
    (SELECT arg_max(par_60_pct, year * 100 + month) FILTER (WHERE par_60_pct IS NOT NULL) FROM p) AS par60_latest_pct,
    (SELECT arg_max(par_90_pct, year * 100 + month) FILTER (WHERE par_90_pct IS NOT NULL) FROM p) AS par90_latest_pct,
    (SELECT arg_max(yoy_growth_pct, year * 100 + month) FILTER (WHERE yoy_growth_pct IS NOT NULL) FROM g) AS yoy_disbursement_pct,
    (SELECT arg_max(pcr_from_metrics, year * 100 + month) FILTER (WHERE pcr_from_metrics IS NOT NULL) FROM pc) AS pcr_latest_pct
