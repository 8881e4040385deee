-- Stored bars merged with the refresh batch, new rows winning, trimmed to the window.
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
merged AS (
  SELECT * FROM new
  UNION ALL
  SELECT s.* FROM stored s ANTI JOIN new n ON n.symbol = s.symbol AND n.data_type = s.data_type AND n.timestamp = s.timestamp
)
SELECT symbol, data_type, timezone('UTC', timestamp) AS timestamp, open, high, low, close, volume, trade_count, vwap FROM merged
WHERE timestamp >= TIMESTAMPTZ '2022-08-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-07-31 23:45:00+00'
