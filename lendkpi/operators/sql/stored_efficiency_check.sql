-- Stored collection ratio against collected over due rounded to 4 places, per month.
WITH c AS (SELECT *, CAST(amount_collected * 100 AS HUGEINT) AS n, CAST(amount_due * 100 AS HUGEINT) AS d
           FROM collections
           WHERE amount_due > 0 AND amount_collected IS NOT NULL AND collection_efficiency IS NOT NULL),
e AS (SELECT *, CAST((CASE WHEN n < 0 THEN -1 ELSE 1 END) * ((2 * 10000 * abs(n) + d) // (2 * d)) AS DECIMAL(38, 0))
                / 10000 AS expected FROM c)
SELECT year, month, COUNT(*) AS n_checked,
       COUNT(*) FILTER (WHERE CAST(collection_efficiency AS DECIMAL(20, 4)) <> CAST(expected AS DECIMAL(20, 4))) AS n_mismatch
FROM e
GROUP BY year, month
ORDER BY year, month
