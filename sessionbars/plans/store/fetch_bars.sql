-- Bars answering seven-day requests over July 2025, both chunk ends inclusive.
WITH latest AS (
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
req AS (
  SELECT r.symbol, r.data_type, CAST(k AS INTEGER) AS chunk_no,
         TIMESTAMPTZ '2025-07-01 00:00:00+00' + k * INTERVAL 7 DAY AS chunk_start,
         least(TIMESTAMPTZ '2025-07-01 00:00:00+00' + (k + 1) * INTERVAL 7 DAY, TIMESTAMPTZ '2025-08-01 00:00:00+00') AS chunk_end
  FROM (SELECT DISTINCT symbol, data_type FROM minute_bars) r CROSS JOIN range(0, 5) AS t(k)
)
SELECT q.symbol, q.data_type, q.chunk_no, timezone('UTC', l.timestamp) AS timestamp, l.open, l.high, l.low, l.close, l.volume, l.trade_count, l.vwap
FROM req q JOIN latest l ON l.symbol = q.symbol AND l.data_type = q.data_type
 AND l.timestamp >= q.chunk_start AND l.timestamp <= q.chunk_end
