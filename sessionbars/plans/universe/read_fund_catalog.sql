-- The fund catalog as text, ticker trimmed and upper-cased.
WITH cat AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, name, asset_class, category, benchmark, issuer, structure,
         inception_date, leveraged, inverse, enabled, reviewed_at, source_url FROM fund_catalog
)
SELECT * FROM cat
