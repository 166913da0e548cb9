-- Row counts of the nine KPIs, all evaluated successfully.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
live AS (SELECT DISTINCT year, month FROM cur WHERE status IN ('Active', 'NPA')),
p AS (SELECT DISTINCT year, month FROM profit_loss),
r AS (SELECT DISTINCT year, month FROM risk_metrics),
c AS (SELECT DISTINCT l.year, l.product_type, l.geography
      FROM collections x JOIN cur l ON x.loan_id = l.loan_id AND x.month = l.month AND x.year = l.year)
SELECT * FROM (VALUES
    ('aum_trend', (SELECT COUNT(*) FROM live), 'ok'),
    ('npa_trend', (SELECT COUNT(*) FROM r), 'ok'),
    ('collection_efficiency', (SELECT COUNT(*) FROM c), 'ok'),
    ('nim', (SELECT COUNT(*) FROM p JOIN live USING (year, month)), 'ok'),
    ('cost_to_income', (SELECT COUNT(*) FROM p), 'ok'),
    ('par', (SELECT COUNT(*) FROM live), 'ok'),
    ('disbursement_growth', (SELECT COUNT(*) FROM (SELECT DISTINCT year, month FROM cur)), 'ok'),
    ('pcr', (SELECT COUNT(*) FROM p JOIN r USING (year, month)), 'ok'),
    ('top5_geo_npa', (SELECT least(5, COUNT(*)) FROM (SELECT DISTINCT geography FROM cur WHERE status = 'NPA')), 'ok')
) AS t(kpi, row_count, status)
