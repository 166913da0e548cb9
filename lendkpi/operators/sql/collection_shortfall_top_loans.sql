-- Per month, the ten loans with the largest unpaid collection amount.
WITH c AS (SELECT DISTINCT * FROM collections),
k AS (SELECT loan_id, year, month, SUM(amount_due) AS due, SUM(coalesce(amount_collected, 0)) AS got
      FROM c GROUP BY loan_id, year, month),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY due - got DESC, loan_id) AS shortfall_rank FROM k)
SELECT year, month, shortfall_rank, loan_id, CAST(ROUND(due, 2) AS DOUBLE) AS total_due,
       CAST(ROUND(got, 2) AS DOUBLE) AS total_collected, CAST(ROUND(due - got, 2) AS DOUBLE) AS shortfall
FROM r WHERE shortfall_rank <= 10
ORDER BY year, month, shortfall_rank
