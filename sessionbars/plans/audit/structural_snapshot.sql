-- Calendar-free check of every landing row per series.
WITH rows_ AS (
  SELECT symbol, data_type, timestamp,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM minute_bars
),
agg AS (
  SELECT symbol, data_type, min(timestamp) AS f, max(timestamp) AS l, count(*) AS n, count(DISTINCT timestamp) AS u,
         count(*) FILTER (WHERE concat_ws(',',
         CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_or_non_numeric_price' END,
         CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
         CASE WHEN high < greatest(open, low, close) THEN 'high_below_ohlc' END,
         CASE WHEN low > least(open, high, close) THEN 'low_above_ohlc' END,
         CASE WHEN volume IS NULL OR volume < 0 THEN 'negative_or_invalid_volume' END) <> '') AS inv,
         count(*) FILTER (WHERE volume = 0) AS zv
  FROM rows_ GROUP BY symbol, data_type
)
SELECT symbol, data_type, CASE WHEN n - u > 0 OR inv > 0 THEN 'warning' ELSE 'ok' END AS status, 'fast' AS quality_mode,
       timezone('UTC', f) AS first_timestamp_utc, timezone('UTC', l) AS last_timestamp_utc,
       CAST(n AS BIGINT) AS observed_rows, CAST(u AS BIGINT) AS unique_timestamps, CAST(n - u AS BIGINT) AS duplicate_timestamps,
       CAST(inv AS BIGINT) AS invalid_ohlcv_rows, CAST(zv AS BIGINT) AS zero_volume_rows,
       CAST(0 AS BIGINT) AS repair_windows, CAST(0 AS BIGINT) AS repaired_rows
FROM agg
