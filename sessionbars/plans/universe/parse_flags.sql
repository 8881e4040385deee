-- Each catalog flag parsed strictly.
WITH cat AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, name, asset_class, category, benchmark, issuer, structure,
         inception_date, leveraged, inverse, enabled, reviewed_at, source_url FROM fund_catalog
),
f AS (
  SELECT ticker, 'leveraged' AS flag, leveraged AS value, CASE WHEN lower(regexp_replace(leveraged, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(leveraged, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END AS parsed FROM cat
  UNION ALL
  SELECT ticker, 'inverse' AS flag, inverse AS value, CASE WHEN lower(regexp_replace(inverse, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(inverse, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END AS parsed FROM cat
  UNION ALL
  SELECT ticker, 'enabled' AS flag, enabled AS value, CASE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes') THEN TRUE WHEN lower(regexp_replace(enabled, '^\s+|\s+$', '', 'g')) IN ('false', '0', 'no') THEN FALSE END AS parsed FROM cat
)
SELECT ticker, flag, value, parsed, parsed IS NOT NULL AS valid FROM f
