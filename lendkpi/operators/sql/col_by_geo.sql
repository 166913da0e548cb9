-- Per geography, the unweighted mean of collection efficiency cells of the latest year.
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
y AS (SELECT max(year) AS y FROM ce),
s AS (SELECT geography, year, SUM(CAST(collection_efficiency_pct AS DECIMAL(20, 2))) * 100 AS tot,
             COUNT(collection_efficiency_pct) AS n
      FROM ce JOIN y ON ce.year = y.y GROUP BY geography, year)
SELECT geography, year,
       CASE WHEN n = 0 THEN NULL ELSE
       CAST((CASE WHEN tot < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(tot AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 END
       AS collection_efficiency_pct
FROM s
ORDER BY geography NULLS LAST
