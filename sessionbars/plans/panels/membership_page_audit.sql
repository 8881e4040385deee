-- Member lists of following pages compared, and the later page's changes dated between them.
WITH listed AS (
  SELECT DISTINCT page_id, translate(upper(trim(symbol)), '.', '/') AS symbol FROM (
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
  ) WHERE trim(symbol) <> ''
),
dated AS (
  SELECT * FROM (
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
  )
),
steps AS (
  SELECT page_id, CAST(fetched_at AS DATE) AS until, lag(page_id) OVER w AS before_id, CAST(lag(fetched_at) OVER w AS DATE) AS since
  FROM membership_pages WINDOW w AS (ORDER BY fetched_at, page_id)
),
observed AS (
  SELECT s.page_id, symbol, 'joined' AS change FROM steps s JOIN listed l USING (page_id) WHERE before_id IS NOT NULL AND NOT EXISTS (FROM listed b WHERE b.page_id = s.before_id AND b.symbol = l.symbol)
  UNION ALL
  SELECT s.page_id, symbol, 'left' FROM steps s JOIN listed l ON l.page_id = s.before_id WHERE NOT EXISTS (FROM listed b WHERE b.page_id = s.page_id AND b.symbol = l.symbol)
),
recorded AS (
  SELECT page_id, translate(upper(trim(ticker)), '.', '/') AS symbol, change, max(change_date) AS recorded_on
  FROM (SELECT page_id, change_date, added_ticker AS ticker, 'joined' AS change FROM dated UNION ALL SELECT page_id, change_date, removed_ticker, 'left' FROM dated) JOIN steps USING (page_id)
  WHERE change_date > since AND change_date <= until AND trim(ticker) <> '' GROUP BY ALL
)
SELECT page_id, symbol, change, o.seen IS NOT NULL AS observed, recorded_on
FROM (SELECT *, TRUE AS seen FROM observed) o FULL JOIN recorded r USING (page_id, symbol, change)
