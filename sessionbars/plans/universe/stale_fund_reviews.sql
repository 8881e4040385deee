-- Enabled funds reviewed more than 120 days before 2025-08-01.
WITH cat AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, name, asset_class, category, benchmark, issuer, structure,
         inception_date, leveraged, inverse, enabled, reviewed_at, source_url FROM fund_catalog
)
SELECT ticker, CASE WHEN regexp_full_match(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS reviewed_at, CAST(DATE '2025-08-01' - CASE WHEN regexp_full_match(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS INTEGER) AS days_since
FROM cat WHERE COALESCE(CASE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END, FALSE) AND (CASE WHEN regexp_full_match(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) < DATE '2025-08-01' - INTERVAL 120 DAY
