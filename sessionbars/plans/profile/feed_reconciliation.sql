-- Thirty-minute feed bars against bars rebuilt from regular one-minute bars.
WITH exc AS (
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
),
lmin AS (
  SELECT symbol, data_type, timestamp,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(trade_count) THEN NULL ELSE trade_count END AS trade_count,
         CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, data_type, timestamp
                                     ORDER BY received_at DESC, request_id DESC, row_no DESC) AS rn
        FROM minute_bars WHERE TRUE) WHERE rn = 1
),
lhh AS (
  SELECT symbol, data_type, timestamp,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(trade_count) THEN NULL ELSE trade_count END AS trade_count,
         CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, data_type, timestamp
                                     ORDER BY received_at DESC, request_id DESC, row_no DESC) AS rn
        FROM halfhour_bars WHERE TRUE) WHERE rn = 1
),
kmin AS (
  SELECT l.*, s.session_date, s.market_open, s.market_close
  FROM lmin l JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', l.timestamp) AS DATE)
  WHERE l.timestamp >= s.market_open AND l.timestamp < s.market_close AND l.volume > 0
),
khh AS (
  SELECT l.*, s.session_date, s.market_open, s.market_close
  FROM lhh l JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', l.timestamp) AS DATE)
  WHERE l.timestamp >= s.market_open AND l.timestamp < s.market_close AND l.volume > 0
),
rebuilt AS (
  SELECT symbol, data_type,
         market_open + to_microseconds(CAST(floor((epoch_us(timestamp) - epoch_us(market_open)) / 1800000000.0) AS BIGINT) * 1800000000) AS bucket,
         arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS rebuilt_close,
         COALESCE(sum(volume), 0) AS rebuilt_volume
  FROM kmin GROUP BY symbol, data_type, bucket HAVING count(close) > 0
)
SELECT r.symbol, r.data_type, timezone('UTC', r.bucket) AS timestamp, r.rebuilt_close, f.close AS feed_close,
       f.close - r.rebuilt_close AS close_diff, r.rebuilt_volume, f.volume AS feed_volume, f.volume - r.rebuilt_volume AS volume_diff
FROM rebuilt r JOIN khh f ON f.symbol = r.symbol AND f.data_type = r.data_type AND f.timestamp = r.bucket
