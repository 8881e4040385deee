-- Five-minute bars of the stored minutes against those of the stored minutes with the re-fetched ones laid over them.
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
copies AS (
  SELECT 'old' AS side, 0 AS refetched, * FROM minute_bars
  UNION ALL BY NAME SELECT 'new' AS side, 0 AS refetched, * FROM minute_bars
  UNION ALL BY NAME SELECT 'new' AS side, 1 AS refetched, * FROM minute_refetches
),
latest AS (
  SELECT side, symbol, data_type, timestamp,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(trade_count) THEN NULL ELSE trade_count END AS trade_count,
         CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
  FROM (SELECT *, row_number() OVER (PARTITION BY side, symbol, data_type, timestamp
                                     ORDER BY refetched DESC, received_at DESC, request_id DESC, row_no DESC) AS rn
        FROM copies) WHERE rn = 1
),
kept AS (
  SELECT l.*, s.session_date, s.market_open, s.market_close
  FROM latest l JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', l.timestamp) AS DATE)
  WHERE l.timestamp >= s.market_open AND l.timestamp < s.market_close AND l.volume > 0
),
widths AS (SELECT '5min' AS bar_interval, 300000000 AS wus),
tagged AS (
  SELECT k.*, w.bar_interval,
         k.market_open + to_microseconds(CAST(floor((epoch_us(k.timestamp) - epoch_us(k.market_open)) / CAST(w.wus AS DOUBLE)) AS BIGINT) * w.wus) AS bucket
  FROM kept k CROSS JOIN widths w 
),
bars AS (
SELECT side, symbol, data_type, timezone('UTC', bucket) AS timestamp,
       arg_min(open, timestamp) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS close,
       COALESCE(sum(volume), 0) AS volume,
       COALESCE(sum(trade_count), 0) AS trade_count,
       sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL)
         / NULLIF(sum(volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL), 0) AS vwap,
       CAST(count(close) * 1 AS BIGINT) AS source_minutes
FROM tagged
GROUP BY side, symbol, data_type, bucket
HAVING count(close) > 0
)
SELECT symbol, data_type, timestamp, CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.open, n.high, n.low, n.close, n.volume, n.trade_count, n.vwap, n.source_minutes
FROM (SELECT * FROM bars WHERE side = 'old') o FULL JOIN (SELECT * FROM bars WHERE side = 'new') n USING (symbol, data_type, timestamp)
WHERE o.side IS NULL OR n.side IS NULL
    OR NOT ((o.open IS NULL AND n.open IS NULL) OR COALESCE(abs(o.open - n.open) <= 1e-10 * greatest(abs(o.open), 1), FALSE))
    OR NOT ((o.high IS NULL AND n.high IS NULL) OR COALESCE(abs(o.high - n.high) <= 1e-10 * greatest(abs(o.high), 1), FALSE))
    OR NOT ((o.low IS NULL AND n.low IS NULL) OR COALESCE(abs(o.low - n.low) <= 1e-10 * greatest(abs(o.low), 1), FALSE))
    OR NOT ((o.close IS NULL AND n.close IS NULL) OR COALESCE(abs(o.close - n.close) <= 1e-10 * greatest(abs(o.close), 1), FALSE))
    OR NOT ((o.volume IS NULL AND n.volume IS NULL) OR COALESCE(abs(o.volume - n.volume) <= 1e-10 * greatest(abs(o.volume), 1), FALSE))
    OR NOT ((o.trade_count IS NULL AND n.trade_count IS NULL) OR COALESCE(abs(o.trade_count - n.trade_count) <= 1e-10 * greatest(abs(o.trade_count), 1), FALSE))
    OR NOT ((o.vwap IS NULL AND n.vwap IS NULL) OR COALESCE(abs(o.vwap - n.vwap) <= 1e-10 * greatest(abs(o.vwap), 1), FALSE))
    OR NOT ((o.source_minutes IS NULL AND n.source_minutes IS NULL) OR COALESCE(abs(o.source_minutes - n.source_minutes) <= 1e-10 * greatest(abs(o.source_minutes), 1), FALSE))
