-- CSV bars inside regular sessions, numbered anew in each file; files without a volume column are not checked for it.
WITH hdr AS (
  SELECT file_name, list_transform(string_split(line, ','), lambda c: lower(regexp_replace(c, '^\s+|\s+$', '', 'g'))) AS names
  FROM bar_file_lines WHERE line_no = 1
),
dat AS (
  SELECT d.file_name, d.line_no, string_split(d.line, ',') AS fields, h.names
  FROM bar_file_lines d LEFT JOIN hdr h USING (file_name) WHERE d.line_no > 1
),
fv AS (
  SELECT file_name, line_no,
         CASE WHEN list_position(names, 'symbol') IS NOT NULL THEN fields[list_position(names, 'symbol')] END AS symbol,
         CASE WHEN list_position(names, 'timestamp') IS NOT NULL THEN fields[list_position(names, 'timestamp')] END AS raw,
         CASE WHEN list_position(names, 'open') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'open')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
         CASE WHEN list_position(names, 'high') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'high')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
         CASE WHEN list_position(names, 'low') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'low')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
         CASE WHEN list_position(names, 'close') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'close')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close,
         CASE WHEN list_position(names, 'volume') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'volume')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume,
         CASE WHEN list_position(names, 'trade_count') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'trade_count')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trade_count,
         CASE WHEN list_position(names, 'vwap') IS NOT NULL THEN try_cast(regexp_replace(fields[list_position(names, 'vwap')], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS vwap
  FROM dat
),
units AS (
  SELECT file_name,
         CASE WHEN NOT bool_and(regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')) THEN 'text'
              WHEN median(abs(try_cast(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE))) < 1e11 THEN 's'
              WHEN median(abs(try_cast(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE))) < 1e14 THEN 'ms'
              WHEN median(abs(try_cast(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE))) < 1e17 THEN 'us'
              ELSE 'ns' END AS unit
  FROM fv WHERE raw IS NOT NULL AND regexp_replace(raw, '^\s+|\s+$', '', 'g') <> '' GROUP BY file_name
),
ts AS (
  SELECT f.file_name, f.line_no, f.raw, COALESCE(u.unit, 'text') AS unit,
         CASE WHEN f.raw IS NULL OR regexp_replace(f.raw, '^\s+|\s+$', '', 'g') = '' THEN NULL
              WHEN COALESCE(u.unit, 'text') = 'text' THEN
                CASE WHEN regexp_matches(regexp_replace(f.raw, '^\s+|\s+$', '', 'g'), '[0-9][T ][0-9].*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                     THEN timezone('UTC', try_cast(regexp_replace(f.raw, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ))
                     ELSE try_cast(regexp_replace(f.raw, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END
              WHEN u.unit = 's' THEN timezone('UTC', to_timestamp(CAST(regexp_replace(f.raw, '^\s+|\s+$', '', 'g') AS BIGINT)))
              WHEN u.unit = 'ms' THEN make_timestamp(CAST(regexp_replace(f.raw, '^\s+|\s+$', '', 'g') AS BIGINT) * 1000)
              WHEN u.unit = 'us' THEN make_timestamp(CAST(regexp_replace(f.raw, '^\s+|\s+$', '', 'g') AS BIGINT))
              ELSE make_timestamp(CAST(floor(CAST(regexp_replace(f.raw, '^\s+|\s+$', '', 'g') AS HUGEINT) / 1000) AS BIGINT)) END AS timestamp_utc
  FROM fv f LEFT JOIN units u USING (file_name)
),
bars AS (
  SELECT f.file_name, CAST(f.line_no AS INTEGER) AS line_no, f.symbol, t.timestamp_utc AS timestamp,
         CASE WHEN isnan(f.open) THEN NULL ELSE f.open END AS open, CASE WHEN isnan(f.high) THEN NULL ELSE f.high END AS high, CASE WHEN isnan(f.low) THEN NULL ELSE f.low END AS low, CASE WHEN isnan(f.close) THEN NULL ELSE f.close END AS close, CASE WHEN isnan(f.volume) THEN NULL ELSE f.volume END AS volume, CASE WHEN isnan(f.trade_count) THEN NULL ELSE f.trade_count END AS trade_count, CASE WHEN isnan(f.vwap) THEN NULL ELSE f.vwap END AS vwap
  FROM fv f JOIN ts t USING (file_name, line_no)
),
exc AS (
  SELECT DISTINCT calendar, tz, exception_date, kind, early_close_local
  FROM calendar_exceptions WHERE calendar = 'XNYS'
),
days AS (
  SELECT CAST(d AS DATE) AS session_date
  FROM range((SELECT make_date(year(min(exception_date)), 1, 1) FROM exc)::TIMESTAMP,
             (SELECT make_date(year(max(exception_date)), 12, 31) FROM exc)::TIMESTAMP + INTERVAL 1 DAY,
             INTERVAL 1 DAY) AS t(d)
),
sessions AS (
  SELECT d.session_date,
         timezone('America/New_York', d.session_date + TIME '09:30') AS market_open,
         timezone('America/New_York', d.session_date + COALESCE(CAST(e.early_close_local AS TIME), TIME '16:00')) AS market_close
  FROM days d LEFT JOIN exc e ON e.exception_date = d.session_date AND e.kind = 'early_close'
  WHERE isodow(d.session_date) <= 5
    AND d.session_date NOT IN (SELECT exception_date FROM exc WHERE kind = 'closed')
)
SELECT b.file_name, CAST(1 + row_number() OVER (PARTITION BY b.file_name ORDER BY b.line_no) AS INTEGER) AS line_no,
       b.symbol, b.timestamp, b.open, b.high, b.low, b.close, b.volume, b.trade_count, b.vwap
FROM bars b JOIN hdr h USING (file_name)
JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', timezone('UTC', b.timestamp)) AS DATE)
WHERE list_contains(h.names, 'symbol') AND list_contains(h.names, 'timestamp')
  AND timezone('UTC', b.timestamp) >= s.market_open AND timezone('UTC', b.timestamp) < s.market_close
  AND (b.volume > 0 OR NOT list_contains(h.names, 'volume'))
