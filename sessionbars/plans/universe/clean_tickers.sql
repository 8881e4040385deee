-- Cleaned member and removed tickers per page.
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
changes_used AS (SELECT * FROM changes),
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
)
SELECT page_id, symbol, CASE WHEN min(rank) = 1 THEN 'member' ELSE 'removed' END AS role FROM valid GROUP BY page_id, symbol
