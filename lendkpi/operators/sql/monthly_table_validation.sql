-- Missing, repeated and out-of-range months in the P&L and risk tables.
WITH t AS (
    SELECT 'profit_loss' AS table_name, year, month FROM profit_loss
    UNION ALL
    SELECT 'risk_metrics', year, month FROM risk_metrics
),
pm AS (SELECT table_name, year, month, COUNT(*) AS n_rows FROM t GROUP BY ALL),
b AS (SELECT table_name, min(year * 12 + month) AS lo, max(year * 12 + month) AS hi
      FROM pm WHERE month BETWEEN 1 AND 12 GROUP BY table_name),
s AS (SELECT table_name, unnest(range(lo, hi + 1)) AS t FROM b),
miss AS (SELECT s.table_name, CAST((s.t - 1) // 12 AS INTEGER) AS year, CAST((s.t - 1) % 12 + 1 AS INTEGER) AS month,
                'missing' AS issue, CAST(0 AS BIGINT) AS n_rows
         FROM s WHERE NOT EXISTS (SELECT 1 FROM pm WHERE pm.table_name = s.table_name
                                  AND pm.month BETWEEN 1 AND 12 AND pm.year * 12 + pm.month = s.t))
SELECT table_name, year, month, 'repeated' AS issue, n_rows FROM pm WHERE n_rows > 1
UNION ALL
SELECT table_name, year, month, 'month_range', n_rows FROM pm WHERE month IS NULL OR month NOT BETWEEN 1 AND 12
UNION ALL
SELECT * FROM miss
ORDER BY table_name, year, month, issue
