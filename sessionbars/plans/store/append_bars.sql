-- Stored bars plus new bars after each series' last stored bar.
WITH stored AS (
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
new AS (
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
        FROM minute_bars WHERE received_at >= TIMESTAMPTZ '2025-07-24 00:00:00+00') WHERE rn = 1
),
last AS (SELECT symbol, data_type, max(timestamp) AS last_ts FROM stored GROUP BY symbol, data_type)
SELECT symbol, data_type, timezone('UTC', timestamp) AS timestamp, open, high, low, close, volume, trade_count, vwap FROM stored
UNION ALL
SELECT n.symbol, n.data_type, timezone('UTC', n.timestamp) AS timestamp, n.open, n.high, n.low, n.close, n.volume, n.trade_count, n.vwap FROM new n LEFT JOIN last l ON l.symbol = n.symbol AND l.data_type = n.data_type
WHERE l.last_ts IS NULL OR n.timestamp > l.last_ts
