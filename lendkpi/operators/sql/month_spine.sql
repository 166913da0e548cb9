-- Every calendar month between the first and last booking month of the loan table.
WITH b AS (SELECT
           arg_min(year * 12 + month, year * 100 + month) AS lo,
                  arg_max(year * 12 + month, year * 100 + month) AS hi
           FROM loan_portfolio),
s AS (SELECT unnest(range(lo, hi + 1)) AS t FROM b WHERE lo <= hi)
SELECT CAST((t - 1) // 12 AS INTEGER) AS year, CAST((t - 1) % 12 + 1 AS INTEGER) AS month, CAST(t AS INTEGER) AS ordinal
FROM s
ORDER BY t
