-- Collection rows per month collecting more than due, carrying negative amounts or still pending.
WITH r AS (
    SELECT year, month, 'collected_above_due' AS rule FROM collections WHERE amount_collected > amount_due
    UNION ALL
    SELECT year, month, 'negative_amount' FROM collections WHERE amount_due < 0 OR amount_collected < 0
    UNION ALL
    SELECT year, month, 'pending' FROM collections WHERE amount_collected IS NULL
)
SELECT year, month, rule, COUNT(*) AS n_rows FROM r GROUP BY year, month, rule
ORDER BY year, month, rule
