-- Previous regular output before each series' last output session, redone from there.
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
stored AS (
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
        FROM minute_bars WHERE received_at < TIMESTAMPTZ '2025-07-24 00:00:00+00') WHERE rn = 1
),
cur AS (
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
prev AS (
  SELECT l.*, s.session_date, s.market_open, s.market_close
  FROM stored l JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', l.timestamp) AS DATE)
  WHERE l.timestamp >= s.market_open AND l.timestamp < s.market_close AND l.volume > 0
),
cur_reg AS (
  SELECT l.*, s.session_date, s.market_open, s.market_close
  FROM cur l JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', l.timestamp) AS DATE)
  WHERE l.timestamp >= s.market_open AND l.timestamp < s.market_close AND l.volume > 0
),
cuts AS (
  SELECT p.symbol, p.data_type, s.market_open AS cut
  FROM (SELECT symbol, data_type, max(timestamp) AS last_ts FROM prev GROUP BY symbol, data_type) p
  JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', p.last_ts) AS DATE)
)
SELECT p.symbol, p.data_type, timezone('UTC', p.timestamp) AS timestamp, p.open, p.high, p.low, p.close, p.volume, p.trade_count, p.vwap FROM prev p JOIN cuts c USING (symbol, data_type) WHERE p.timestamp < c.cut
UNION ALL
SELECT r.symbol, r.data_type, timezone('UTC', r.timestamp) AS timestamp, r.open, r.high, r.low, r.close, r.volume, r.trade_count, r.vwap FROM cur_reg r LEFT JOIN cuts c USING (symbol, data_type) WHERE c.cut IS NULL OR r.timestamp >= c.cut
