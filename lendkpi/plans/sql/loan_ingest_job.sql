-- The ingested loan table: accepted feed rows that break no loan rule, the last delivery per loan key.
WITH l AS (
    SELECT file_name, line_no,
           regexp_replace(CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                          '\r$', '') AS text
    FROM portfolio_csv_lines
),
ok_files AS (
    SELECT DISTINCT file_name FROM l
    WHERE line_no = 1
      AND text = 'loan_id,month,year,product_type,disbursed_amount,outstanding_amount,status,customer_segment,geography,interest_rate,emi_amount,dpd_bucket'
),
d AS (
    SELECT l.file_name, l.line_no,
           list_transform(
               string_split(array_to_string(list_transform(string_split(l.text, '"'),
                   lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '"'), ','),
               lambda f: replace(f, chr(1), ',')) AS raw
    FROM l JOIN ok_files USING (file_name)
    WHERE l.line_no > 1 AND trim(l.text) <> '' AND NOT starts_with(l.text, '#')
),
t AS (
    SELECT file_name, line_no, len(raw) AS n,
           list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                         THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                         WHEN f = '' OR f = 'NA' THEN NULL ELSE f END) AS v
    FROM d
),
typed AS (
    SELECT file_name, line_no, n, v,
           CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS loan_id,
           CASE WHEN regexp_full_match(v[2], '[+-]?[0-9]+') THEN TRY_CAST(v[2] AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(v[3], '[+-]?[0-9]+') THEN TRY_CAST(v[3] AS INTEGER) END AS year,
           v[4] AS product_type,
           CASE WHEN regexp_full_match(v[5], '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?') THEN TRY_CAST(v[5] AS DECIMAL(18, 2)) END AS disbursed_amount,
           CASE WHEN regexp_full_match(v[6], '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?') THEN TRY_CAST(v[6] AS DECIMAL(18, 2)) END AS outstanding_amount,
           v[7] AS status,
           v[8] AS customer_segment,
           v[9] AS geography,
           CASE WHEN regexp_full_match(v[10], '[+-]?[0-9]{1,7}(\.[0-9]{1,2})?') THEN TRY_CAST(v[10] AS DECIMAL(9, 2)) END AS interest_rate,
           CASE WHEN regexp_full_match(v[11], '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?') THEN TRY_CAST(v[11] AS DECIMAL(18, 2)) END AS emi_amount,
           CASE WHEN regexp_full_match(v[12], '[+-]?[0-9]+') THEN TRY_CAST(v[12] AS INTEGER) END AS dpd_bucket
    FROM t
),
accepted AS (
    SELECT file_name, line_no, loan_id, month, year, product_type, disbursed_amount, outstanding_amount, status,
           customer_segment, geography, interest_rate, emi_amount, dpd_bucket
    FROM typed
    WHERE n = 12
      AND NOT (v[1] IS NOT NULL AND loan_id IS NULL) AND NOT (v[2] IS NOT NULL AND month IS NULL)
      AND NOT (v[3] IS NOT NULL AND year IS NULL) AND NOT (v[5] IS NOT NULL AND disbursed_amount IS NULL)
      AND NOT (v[6] IS NOT NULL AND outstanding_amount IS NULL) AND NOT (v[10] IS NOT NULL AND interest_rate IS NULL)
      AND NOT (v[11] IS NOT NULL AND emi_amount IS NULL) AND NOT (v[12] IS NOT NULL AND dpd_bucket IS NULL)
),
valid AS (
    SELECT * FROM accepted
    WHERE loan_id IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
      AND status IN ('Active', 'Closed', 'NPA', 'Written-off')
      AND product_type IN ('Personal', 'Business', 'Home', 'Vehicle')
      AND geography IN ('Metro', 'Tier1', 'Tier2', 'Rural')
      AND month BETWEEN 1 AND 12
      AND NOT coalesce(disbursed_amount < 0 OR outstanding_amount < 0, false)
      AND dpd_bucket IN (0, 30, 60, 90, 180, 360)
      AND NOT coalesce(status IN ('Closed', 'Written-off') AND outstanding_amount <> 0, false)
)
SELECT loan_id, month, year, product_type, disbursed_amount, outstanding_amount, status, customer_segment,
       geography, interest_rate, emi_amount, dpd_bucket
FROM valid
QUALIFY row_number() OVER (PARTITION BY loan_id, year, month ORDER BY file_name DESC, line_no DESC) = 1
