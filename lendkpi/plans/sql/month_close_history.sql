-- For every close, the live balance of each booking month from the deliveries known by then.
WITH closes AS (
    SELECT year AS close_year, month AS close_month, year * 12 + month AS c,
           CAST(make_date(year + month // 12, month % 12 + 1, 6) AS TIMESTAMP) AS at
    FROM (SELECT DISTINCT year, month FROM loan_portfolio)
),
known AS (
    SELECT c.*, l.year, l.month, l.status, l.outstanding_amount AS bal
    FROM closes c JOIN loan_portfolio l ON l.year * 12 + l.month <= c.c AND l.extracted_at::TIMESTAMP < c.at
    QUALIFY row_number() OVER (PARTITION BY c.c, l.loan_id, l.year, l.month ORDER BY l.extracted_at DESC) = 1
),
sums AS (
    SELECT close_year, close_month, c, year, month, ROUND(SUM(bal) * 0.01, 2) AS aum,
           CAST(coalesce(SUM(bal) FILTER (WHERE status = 'NPA'), 0) * 100 AS HUGEINT) AS n, CAST(SUM(bal) * 100 AS HUGEINT) AS d
    FROM known WHERE status IN ('Active', 'NPA') GROUP BY ALL
),
ranked AS (SELECT c, lag(c) OVER (ORDER BY c) AS before FROM closes)
SELECT s.close_year, s.close_month, s.year, s.month, CAST(s.aum AS DOUBLE) AS aum_crores,
       CASE WHEN s.d = 0 THEN NULL ELSE CAST((CASE WHEN (s.n < 0) <> (s.d < 0) THEN -1 ELSE 1 END)
            * ((2 * 10000 * abs(s.n) + abs(s.d)) // (2 * abs(s.d))) AS DOUBLE) / 100 END AS gnpa_pct,
       CAST(s.aum - p.aum AS DOUBLE) AS restated_crores
FROM sums s JOIN ranked r ON r.c = s.c LEFT JOIN sums p ON p.c = r.before AND p.year = s.year AND p.month = s.month
ORDER BY s.close_year, s.close_month, s.year, s.month
