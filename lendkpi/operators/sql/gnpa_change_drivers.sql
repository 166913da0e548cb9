-- Rate and mix effects per product and geography between consecutive years.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
cells AS (
    SELECT year, product_type AS p, geography AS g, CAST(sum(outstanding_amount) AS DOUBLE) AS bal,
           CAST(coalesce(sum(outstanding_amount) FILTER (WHERE status = 'NPA'), 0) AS DOUBLE) AS npa
    FROM cur WHERE status IN ('Active', 'NPA') GROUP BY ALL
),
years AS (SELECT year, sum(bal) AS total, sum(npa) / sum(bal) AS ratio FROM cells GROUP BY year HAVING sum(bal) <> 0),
keys AS (
    SELECT DISTINCT y.year, y.total, z.total AS total0, z.ratio AS ratio0, c.p, c.g
    FROM years y JOIN years z ON z.year = y.year - 1 JOIN cells c ON c.year IN (y.year, z.year) AND c.bal <> 0
),
pairs AS (
    SELECT k.*, coalesce(a.bal, 0) / k.total AS w, coalesce(b.bal, 0) / k.total0 AS w0,
           CASE WHEN a.bal <> 0 THEN a.npa / a.bal END AS r, CASE WHEN b.bal <> 0 THEN b.npa / b.bal END AS r0
    FROM keys k
    LEFT JOIN cells a ON a.year = k.year AND a.p IS NOT DISTINCT FROM k.p AND a.g IS NOT DISTINCT FROM k.g
    LEFT JOIN cells b ON b.year = k.year - 1 AND b.p IS NOT DISTINCT FROM k.p AND b.g IS NOT DISTINCT FROM k.g
)
SELECT year, p AS product_type, g AS geography, 100 * w * (coalesce(r, r0) - coalesce(r0, r)) AS rate_effect_pp,
       100 * (w - w0) * (coalesce(r0, r) - ratio0) AS mix_effect_pp
FROM pairs
ORDER BY year, product_type NULLS LAST, geography NULLS LAST
