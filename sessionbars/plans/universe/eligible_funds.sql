-- Catalog funds eligible for collection at 2025-08-01.
WITH cat AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, name, asset_class, category, benchmark, issuer, structure,
         inception_date, leveraged, inverse, enabled, reviewed_at, source_url FROM fund_catalog
),
v AS (
  SELECT ticker, 1 AS rule_no, 'blank_metadata' AS rule FROM cat WHERE COALESCE(regexp_replace(name, '^\s+|\s+$', '', 'g') = '', TRUE) OR COALESCE(regexp_replace(asset_class, '^\s+|\s+$', '', 'g') = '', TRUE) OR COALESCE(regexp_replace(category, '^\s+|\s+$', '', 'g') = '', TRUE) OR COALESCE(regexp_replace(benchmark, '^\s+|\s+$', '', 'g') = '', TRUE) OR COALESCE(regexp_replace(issuer, '^\s+|\s+$', '', 'g') = '', TRUE) OR COALESCE(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g') = '', TRUE) OR COALESCE(regexp_replace(source_url, '^\s+|\s+$', '', 'g') = '', TRUE)
  UNION ALL SELECT ticker, 2, 'invalid_ticker' FROM cat WHERE NOT COALESCE(regexp_full_match(ticker, '[A-Z][A-Z0-9.-]{0,9}'), FALSE)
  UNION ALL SELECT ticker, 3, 'duplicate_ticker' FROM cat WHERE ticker IN (SELECT ticker FROM cat GROUP BY ticker HAVING count(*) > 1)
  UNION ALL SELECT ticker, 4, 'invalid_flag' FROM cat WHERE (CASE WHEN lower(regexp_replace(leveraged, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(leveraged, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END) IS NULL OR (CASE WHEN lower(regexp_replace(inverse, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(inverse, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END) IS NULL OR (CASE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END) IS NULL
  UNION ALL SELECT ticker, 5, 'disallowed_structure' FROM cat WHERE COALESCE(CASE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END, FALSE)
    AND NOT COALESCE(lower(regexp_replace(structure, '^\s+|\s+$', '', 'g')) IN ('open_end', 'uit', 'grantor_trust', 'commodity_pool'), FALSE)
  UNION ALL SELECT ticker, 6, 'invalid_inception_date' FROM cat WHERE (CASE WHEN regexp_full_match(regexp_replace(inception_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(regexp_replace(inception_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL
  UNION ALL SELECT ticker, 7, 'invalid_review_date' FROM cat WHERE (CASE WHEN regexp_full_match(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(regexp_replace(reviewed_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL
  UNION ALL SELECT ticker, 8, 'insecure_source_url' FROM cat WHERE COALESCE(CASE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END, FALSE)
    AND NOT COALESCE(starts_with(regexp_replace(source_url, '^\s+|\s+$', '', 'g'), 'https://'), FALSE)
),
elig AS (
  SELECT DISTINCT ticker FROM cat
  WHERE ticker NOT IN (SELECT ticker FROM v)
    AND COALESCE(CASE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END, FALSE) AND NOT COALESCE(CASE WHEN lower(regexp_replace(leveraged, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(leveraged, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END, TRUE)
    AND NOT COALESCE(CASE WHEN lower(regexp_replace(inverse, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(inverse, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END, TRUE)
    AND lower(regexp_replace(structure, '^\s+|\s+$', '', 'g')) IN ('open_end', 'uit', 'grantor_trust', 'commodity_pool')
    AND (CASE WHEN regexp_full_match(regexp_replace(inception_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(regexp_replace(inception_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END) <= DATE '2022-08-01'
)
SELECT ticker FROM elig
