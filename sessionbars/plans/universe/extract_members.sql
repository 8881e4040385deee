-- Symbol cells of the first table of every stored page.
WITH pages AS (
  SELECT page_id, fetched_at, regexp_extract_all(html, '(?is)<table\b.*?</table>') AS tables FROM membership_pages
),
mrows AS (
  SELECT page_id, fetched_at, unnest(regexp_extract_all(tables[1], '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS row FROM pages
),
members AS (
  SELECT DISTINCT page_id, fetched_at, regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_extract_all(row, '(?is)<td\b[^>]*>(.*?)</td>', 1)[1], '<[^>]*>', '', 'g'), '\[[^\]]*\]', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS symbol
  FROM mrows WHERE regexp_matches(row, '(?i)<td\b')
)
SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, symbol FROM members WHERE symbol IS NOT NULL AND symbol <> ''
