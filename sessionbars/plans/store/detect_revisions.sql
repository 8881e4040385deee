-- Earliest shared key per series whose re-fetched values differ, all values and prices only.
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
)
SELECT s.symbol, s.data_type, CAST(count(*) AS BIGINT) AS shared_keys,
       timezone('UTC', min(s.timestamp) FILTER (WHERE NOT ((s.open IS NULL AND n.open IS NULL) OR (s.open IS NOT NULL AND n.open IS NOT NULL AND abs(s.open - n.open) <= 1e-10 * greatest(abs(s.open), 1.0))) OR NOT ((s.high IS NULL AND n.high IS NULL) OR (s.high IS NOT NULL AND n.high IS NOT NULL AND abs(s.high - n.high) <= 1e-10 * greatest(abs(s.high), 1.0))) OR NOT ((s.low IS NULL AND n.low IS NULL) OR (s.low IS NOT NULL AND n.low IS NOT NULL AND abs(s.low - n.low) <= 1e-10 * greatest(abs(s.low), 1.0))) OR NOT ((s.close IS NULL AND n.close IS NULL) OR (s.close IS NOT NULL AND n.close IS NOT NULL AND abs(s.close - n.close) <= 1e-10 * greatest(abs(s.close), 1.0))) OR NOT ((s.volume IS NULL AND n.volume IS NULL) OR (s.volume IS NOT NULL AND n.volume IS NOT NULL AND abs(s.volume - n.volume) <= 1e-10 * greatest(abs(s.volume), 1.0))) OR NOT ((s.trade_count IS NULL AND n.trade_count IS NULL) OR (s.trade_count IS NOT NULL AND n.trade_count IS NOT NULL AND abs(s.trade_count - n.trade_count) <= 1e-10 * greatest(abs(s.trade_count), 1.0))) OR NOT ((s.vwap IS NULL AND n.vwap IS NULL) OR (s.vwap IS NOT NULL AND n.vwap IS NOT NULL AND abs(s.vwap - n.vwap) <= 1e-10 * greatest(abs(s.vwap), 1.0))))) AS changed_from_all,
       timezone('UTC', min(s.timestamp) FILTER (WHERE NOT ((s.open IS NULL AND n.open IS NULL) OR (s.open IS NOT NULL AND n.open IS NOT NULL AND abs(s.open - n.open) <= 1e-10 * greatest(abs(s.open), 1.0))) OR NOT ((s.high IS NULL AND n.high IS NULL) OR (s.high IS NOT NULL AND n.high IS NOT NULL AND abs(s.high - n.high) <= 1e-10 * greatest(abs(s.high), 1.0))) OR NOT ((s.low IS NULL AND n.low IS NULL) OR (s.low IS NOT NULL AND n.low IS NOT NULL AND abs(s.low - n.low) <= 1e-10 * greatest(abs(s.low), 1.0))) OR NOT ((s.close IS NULL AND n.close IS NULL) OR (s.close IS NOT NULL AND n.close IS NOT NULL AND abs(s.close - n.close) <= 1e-10 * greatest(abs(s.close), 1.0))) OR NOT ((s.vwap IS NULL AND n.vwap IS NULL) OR (s.vwap IS NOT NULL AND n.vwap IS NOT NULL AND abs(s.vwap - n.vwap) <= 1e-10 * greatest(abs(s.vwap), 1.0))))) AS changed_from_prices
FROM stored s JOIN new n ON n.symbol = s.symbol AND n.data_type = s.data_type AND n.timestamp = s.timestamp
GROUP BY s.symbol, s.data_type
