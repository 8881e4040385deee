-- Hourly, four-hour and daily bars from regular thirty-minute bars.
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
latest AS (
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
kept AS (
  SELECT l.*, s.session_date, s.market_open, s.market_close
  FROM latest l JOIN sessions s ON s.session_date = CAST(timezone('America/New_York', l.timestamp) AS DATE)
  WHERE l.timestamp >= s.market_open AND l.timestamp < s.market_close AND l.volume > 0
),
widths AS (SELECT '1hour' AS bar_interval, 3600000000 AS wus UNION ALL SELECT '4hour' AS bar_interval, 14400000000 AS wus UNION ALL SELECT '1day' AS bar_interval, 86400000000 AS wus),
tagged AS (
  SELECT k.*, w.bar_interval,
         k.market_open + to_microseconds(CAST(floor((epoch_us(k.timestamp) - epoch_us(k.market_open)) / CAST(w.wus AS DOUBLE)) AS BIGINT) * w.wus) AS bucket
  FROM kept k CROSS JOIN widths w 
)
SELECT symbol, data_type, bar_interval, timezone('UTC', bucket) AS timestamp,
       arg_min(open, timestamp) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS close,
       COALESCE(sum(volume), 0) AS volume,
       COALESCE(sum(trade_count), 0) AS trade_count,
       sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL)
         / NULLIF(sum(volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL), 0) AS vwap,
       CAST(count(close) * 30 AS BIGINT) AS source_minutes
FROM tagged
GROUP BY symbol, data_type, bar_interval, bucket
HAVING count(close) > 0
