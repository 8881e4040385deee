-- Collection universe: index list plus eligible funds.
WITH pages AS (
  SELECT page_id, fetched_at, regexp_extract_all(html, '(?is)<table\b.*?</table>') AS tables FROM membership_pages
),
mrows AS (
  SELECT page_id, fetched_at, unnest(regexp_extract_all(tables[1], '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS row FROM pages
),
members AS (
  SELECT DISTINCT page_id, fetched_at, regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_extract_all(row, '(?is)<td\b[^>]*>(.*?)</td>', 1)[1], '<[^>]*>', '', 'g'), '\[[^\]]*\]', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS symbol
  FROM mrows WHERE regexp_matches(row, '(?i)<td\b')
),
crows AS (
  SELECT page_id, generate_subscripts(r, 1) - 1 AS row_index, unnest(r) AS row
  FROM (SELECT page_id, list_filter(regexp_extract_all(tables[2], '(?is)<tr\b[^>]*>(.*?)</tr>', 1), lambda x: regexp_matches(x, '(?i)<td\b')) AS r FROM pages)
),
ccells AS (SELECT page_id, row_index, regexp_extract_all(row, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS c FROM crows),
changes AS (
  SELECT page_id, CAST(row_index AS INTEGER) AS row_index,
         CAST(try_strptime(regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(c[1], '<[^>]*>', '', 'g'), '\[[^\]]*\]', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '%B %d, %Y') AS DATE) AS change_date,
         NULLIF(regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(c[2], '<[^>]*>', '', 'g'), '\[[^\]]*\]', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '') AS added_ticker,
         NULLIF(regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(c[4], '<[^>]*>', '', 'g'), '\[[^\]]*\]', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '') AS removed_ticker,
         NULLIF(regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(c[6], '<[^>]*>', '', 'g'), '\[[^\]]*\]', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '') AS reason
  FROM ccells
),
latest_page AS (SELECT arg_max(page_id, (fetched_at, page_id)) AS page_id FROM membership_pages),
changes_used AS (SELECT * FROM changes WHERE page_id = (SELECT page_id FROM latest_page) AND change_date >= DATE '2015-08-01'),
cand AS (
  SELECT page_id, symbol AS raw, 1 AS rank FROM members WHERE symbol <> ''
  UNION ALL
  SELECT page_id, regexp_replace(removed_ticker, '^\s+|\s+$', '', 'g') AS raw, 2 AS rank FROM changes_used
  WHERE removed_ticker IS NOT NULL AND length(regexp_replace(removed_ticker, '^\s+|\s+$', '', 'g')) BETWEEN 1 AND 6
    AND NOT regexp_matches(regexp_replace(removed_ticker, '^\s+|\s+$', '', 'g'), '[0-9]')
),
cleaned AS (
  SELECT page_id, upper(replace(raw, '.', '/')) AS symbol, rank FROM cand
),
valid AS (
  SELECT * FROM cleaned WHERE length(symbol) BETWEEN 1 AND 6 AND (regexp_full_match(symbol, '\p{L}+') OR contains(symbol, '/'))
),
hist AS (
  SELECT symbol, CASE WHEN min(rank) = 1 THEN 'member' ELSE 'removed' END AS role FROM valid
  WHERE page_id = (SELECT page_id FROM latest_page) GROUP BY symbol
),
cat AS (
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
),
saved AS (
  SELECT DISTINCT upper(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS symbol
  FROM (SELECT unnest(string_split(line, ',')) AS p FROM ticker_file_lines WHERE file_name = 'index_tickers_10years.txt')
  WHERE upper(regexp_replace(p, '^\s+|\s+$', '', 'g')) <> ''
),
idx AS (
  SELECT symbol, 'fresh' AS src FROM hist WHERE (SELECT count(*) FROM hist) >= 400
  UNION ALL
  SELECT symbol, 'saved' FROM saved WHERE (SELECT count(*) FROM hist) < 400 AND (SELECT count(*) FROM saved) >= 400
),
universe AS (
  SELECT symbol, bool_or(is_fund) AS is_fund FROM (
    SELECT symbol, FALSE AS is_fund FROM idx UNION ALL SELECT ticker, TRUE FROM elig) GROUP BY symbol
)
SELECT symbol, is_fund FROM universe
