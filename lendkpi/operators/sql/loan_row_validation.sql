-- One row per loan row and broken domain rule; exact repeats report once.
WITH r AS (
    SELECT loan_id, year, month, extracted_at, 'status_domain' AS rule FROM loan_portfolio
    WHERE status IS NULL OR status NOT IN ('Active', 'Closed', 'NPA', 'Written-off')
    UNION ALL
    SELECT loan_id, year, month, extracted_at, 'product_domain' FROM loan_portfolio
    WHERE product_type IS NULL OR product_type NOT IN ('Personal', 'Business', 'Home', 'Vehicle')
    UNION ALL
    SELECT loan_id, year, month, extracted_at, 'geography_domain' FROM loan_portfolio
    WHERE geography IS NULL OR geography NOT IN ('Metro', 'Tier1', 'Tier2', 'Rural')
    UNION ALL
    SELECT loan_id, year, month, extracted_at, 'month_range' FROM loan_portfolio
    WHERE month IS NULL OR month < 1 OR month > 12
    UNION ALL
    SELECT loan_id, year, month, extracted_at, 'negative_amount' FROM loan_portfolio
    WHERE disbursed_amount < 0 OR outstanding_amount < 0
    UNION ALL
    SELECT loan_id, year, month, extracted_at, 'dpd_grid' FROM loan_portfolio
    WHERE dpd_bucket IS NULL OR dpd_bucket NOT IN (0, 30, 60, 90, 180, 360)
    UNION ALL
    SELECT loan_id, year, month, extracted_at, 'closed_balance' FROM loan_portfolio
    WHERE status IN ('Closed', 'Written-off') AND outstanding_amount <> 0
)
SELECT DISTINCT loan_id, year, month, extracted_at, rule FROM r
