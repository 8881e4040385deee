-- Exported CSV bars in provider spelling, later lines winning.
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
files AS (
  SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base, count(*) FILTER (WHERE line_no > 1) AS data_rows
  FROM bar_file_lines GROUP BY file_name
),
scan AS (
  SELECT file_name,
         replace(CASE WHEN regexp_matches(base, '^(.+)_([0-9]+)min_sip_historical\.csv$') THEN regexp_extract(base, '^(.+)_([0-9]+)min_sip_historical\.csv$', 1)
                      ELSE regexp_extract(base, '^(.+)_([0-9]+)min_historical\.csv$', 1) END, '-', '/') AS symbol,
         CASE WHEN regexp_matches(base, '^(.+)_([0-9]+)min_sip_historical\.csv$') THEN regexp_extract(base, '^(.+)_([0-9]+)min_sip_historical\.csv$', 2)
              ELSE regexp_extract(base, '^(.+)_([0-9]+)min_historical\.csv$', 2) END || 'min' AS bar_interval,
         CASE WHEN regexp_matches(base, '^(.+)_([0-9]+)min_sip_historical\.csv$') THEN 'sip'
              WHEN regexp_matches(base, '^(.+)_([0-9]+)min_historical\.csv$') THEN 'legacy' END AS feed,
         CAST(data_rows AS BIGINT) AS data_rows
  FROM files
),
rows_ AS (
  SELECT upper(replace(replace(s.symbol, '-', '.'), '/', '.')) AS symbol, s.bar_interval, t.timestamp_utc AS timestamp, f.*,
         row_number() OVER (PARTITION BY upper(replace(replace(s.symbol, '-', '.'), '/', '.')), s.bar_interval, t.timestamp_utc
                            ORDER BY f.file_name DESC, f.line_no DESC) AS rn
  FROM fv f JOIN ts t USING (file_name, line_no) JOIN scan s ON s.file_name = f.file_name AND s.feed IS NOT NULL
  WHERE t.timestamp_utc IS NOT NULL
)
SELECT symbol, bar_interval, timestamp, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, CASE WHEN isnan(trade_count) THEN NULL ELSE trade_count END AS trade_count, CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
FROM rows_ WHERE rn = 1
