-- Stored row counts of the four report tables.
SELECT 'loan_portfolio' AS table_name, COUNT(*) AS row_count FROM loan_portfolio
UNION ALL SELECT 'collections', COUNT(*) FROM collections
UNION ALL SELECT 'profit_loss', COUNT(*) FROM profit_loss
UNION ALL SELECT 'risk_metrics', COUNT(*) FROM risk_metrics
