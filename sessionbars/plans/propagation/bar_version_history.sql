-- Runs of equal values among each bar's arrivals; of those at one instant the last counts.
WITH arrivals AS (
  SELECT 0 AS source, * FROM minute_bars UNION ALL BY NAME SELECT 1 AS source, * FROM minute_refetches
),
once AS (
  SELECT symbol, data_type, timestamp, received_at, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, CASE WHEN isnan(trade_count) THEN NULL ELSE trade_count END AS trade_count, CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
  FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY symbol, data_type, timestamp, received_at ORDER BY request_id DESC, row_no DESC, source DESC) = 1
),
starts AS (
  SELECT * FROM once
  WINDOW w AS (PARTITION BY symbol, data_type, timestamp ORDER BY received_at)
  QUALIFY row_number() OVER w = 1 OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w OR low IS DISTINCT FROM lag(low) OVER w OR close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w OR trade_count IS DISTINCT FROM lag(trade_count) OVER w OR vwap IS DISTINCT FROM lag(vwap) OVER w
)
SELECT symbol, data_type, timestamp, received_at AS known_from,
       lead(received_at) OVER (PARTITION BY symbol, data_type, timestamp ORDER BY received_at) AS known_until, open, high, low, close, volume, trade_count, vwap
FROM starts
