-- Current loans whose categories, without accents, marks and white space and in any case, name a listed value.
WITH cur AS (
    SELECT * FROM loan_portfolio
    QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY extracted_at DESC) = 1
),
listed AS (
    SELECT * FROM (VALUES ('p', 'Personal'), ('p', 'Business'), ('p', 'Home'), ('p', 'Vehicle'),
        ('s', 'Active'), ('s', 'Closed'), ('s', 'NPA'), ('s', 'Written-off'), ('c', 'Retail'), ('c', 'MSME'), ('c', 'Corporate'),
        ('g', 'Metro'), ('g', 'Tier1'), ('g', 'Tier2'), ('g', 'Rural')) AS v(kind, name)
),
bare AS (
    SELECT *, lower(regexp_replace(strip_accents(product_type), '\s', '', 'g')) AS p, lower(regexp_replace(strip_accents(status), '\s', '', 'g')) AS s,
           lower(regexp_replace(strip_accents(customer_segment), '\s', '', 'g')) AS c, lower(regexp_replace(strip_accents(geography), '\s', '', 'g')) AS g
    FROM cur
)
SELECT loan_id, month, year, coalesce(lp.name, product_type) AS product_type, disbursed_amount, outstanding_amount,
       coalesce(ls.name, status) AS status, coalesce(lc.name, customer_segment) AS customer_segment, coalesce(lg.name, geography) AS geography,
       interest_rate, emi_amount, dpd_bucket, extracted_at
FROM bare b
LEFT JOIN listed lp ON lp.kind = 'p' AND lower(lp.name) = b.p
LEFT JOIN listed ls ON ls.kind = 's' AND lower(ls.name) = b.s
LEFT JOIN listed lc ON lc.kind = 'c' AND lower(lc.name) = b.c
LEFT JOIN listed lg ON lg.kind = 'g' AND lower(lg.name) = b.g
