-- Dated rows of the change table of every stored page (fixed column positions).
WITH pages AS (
  SELECT page_id, fetched_at, regexp_extract_all(html, '(?is)<table\b.*?</table>') AS tables FROM membership_pages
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
)
SELECT * FROM changes WHERE change_date IS NOT NULL
