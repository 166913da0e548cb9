-- The P&L rebuilt: provisions from yearly ratios of income, then tax, profit after tax and margin.
WITH p AS (SELECT DISTINCT * FROM profit_loss),
a AS (SELECT *, ROUND(net_interest_income * CASE year WHEN 2022 THEN 0.12 WHEN 2023 THEN 0.19
                                                      WHEN 2024 THEN 0.13 END, 2) AS prov FROM p),
b AS (SELECT *, net_interest_income - opex - prov AS pbt FROM a),
c AS (SELECT *, ROUND(pbt - ROUND(greatest(pbt * 0.25, 0), 2), 2) AS pat_x,
             CAST(net_interest_income * 100 AS HUGEINT) AS d FROM b)
SELECT month, year, CAST(net_interest_income AS DOUBLE) AS net_interest_income, CAST(opex AS DOUBLE) AS opex,
       CAST(prov AS DOUBLE) AS provisions, CAST(pat_x AS DOUBLE) AS pat,
       CASE WHEN pat_x IS NULL THEN NULL WHEN d = 0 THEN 0.0 ELSE
       CAST((CASE WHEN (pat_x < 0) <> (d < 0) THEN -1 ELSE 1 END)
            * ((2 * 10000 * abs(CAST(pat_x * 100 AS HUGEINT)) + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS net_margin
FROM c
