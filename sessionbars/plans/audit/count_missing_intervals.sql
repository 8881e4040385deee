-- Missing regular thirty-minute slots and their runs per series.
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
bounds AS (SELECT symbol, data_type, min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM kept GROUP BY symbol, data_type),
obs AS (SELECT DISTINCT symbol, data_type, timestamp FROM kept),
grid AS (
  SELECT b.symbol, b.data_type, s.session_date, s.market_open, g.slot
  FROM bounds b
  JOIN sessions s ON s.session_date BETWEEN CAST(timezone('America/New_York', b.first_ts) AS DATE) AND CAST(timezone('America/New_York', b.last_ts) AS DATE)
  CROSS JOIN LATERAL (SELECT unnest(range(s.market_open, s.market_close, INTERVAL 30 MINUTE)) AS slot) g
  WHERE g.slot >= b.first_ts AND g.slot <= b.last_ts
),
miss AS (
  SELECT g.*, epoch_us(g.slot) - epoch_us(g.market_open) AS off_us
  FROM grid g ANTI JOIN obs o ON o.symbol = g.symbol AND o.data_type = g.data_type AND o.timestamp = g.slot
),
isl AS (
  SELECT *, off_us / 1800000000 - row_number() OVER (PARTITION BY symbol, data_type, session_date ORDER BY slot) AS grp
  FROM miss
),
runs AS (
  SELECT symbol, data_type, session_date, min(slot) AS missing_start_utc, max(slot) AS missing_end_utc,
         count(*) AS missing_bars
  FROM isl GROUP BY symbol, data_type, session_date, grp
)
SELECT b.symbol, b.data_type, CAST(COALESCE(sum(r.missing_bars), 0) AS BIGINT) AS missing_bars,
       CAST(count(r.missing_bars) AS BIGINT) AS missing_intervals
FROM bounds b LEFT JOIN runs r USING (symbol, data_type)
GROUP BY b.symbol, b.data_type
