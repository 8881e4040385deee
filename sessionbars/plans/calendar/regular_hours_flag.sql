-- Latest minute bars flagged inside plain weekday market hours.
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
)
SELECT symbol, data_type, timezone('UTC', timestamp) AS timestamp,
       isodow(timezone('America/New_York', timestamp)) <= 5
       AND hour(timezone('America/New_York', timestamp)) * 60 + minute(timezone('America/New_York', timestamp)) BETWEEN 570 AND 959 AS regular_hours
FROM latest
