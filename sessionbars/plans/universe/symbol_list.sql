-- The saved index symbol list, cleaned and distinct.
WITH saved AS (
  SELECT DISTINCT upper(regexp_replace(p, '^\s+|\s+$', '', 'g')) AS symbol
  FROM (SELECT unnest(string_split(line, ',')) AS p FROM ticker_file_lines WHERE file_name = 'index_tickers_10years.txt')
  WHERE upper(regexp_replace(p, '^\s+|\s+$', '', 'g')) <> ''
)
SELECT symbol FROM saved
