-- Stored thirty-minute bars, typed, every row kept.
SELECT symbol, data_type, timezone('UTC', timestamp) AS timestamp,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, CASE WHEN isnan(trade_count) THEN NULL ELSE trade_count END AS trade_count, CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
FROM halfhour_bars
