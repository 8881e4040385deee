-- Keys first received at or after the cut, per series.
WITH allk AS (SELECT DISTINCT symbol, data_type, timestamp FROM minute_bars),
stk AS (SELECT DISTINCT symbol, data_type, timestamp FROM minute_bars WHERE received_at < TIMESTAMPTZ '2025-07-24 00:00:00+00'),
added AS (SELECT a.* FROM allk a ANTI JOIN stk s ON s.symbol = a.symbol AND s.data_type = a.data_type AND s.timestamp = a.timestamp)
SELECT a.symbol, a.data_type, CAST(count(d.timestamp) AS BIGINT) AS added_rows, timezone('UTC', min(d.timestamp)) AS first_added
FROM (SELECT DISTINCT symbol, data_type FROM allk) a
LEFT JOIN added d ON d.symbol = a.symbol AND d.data_type = a.data_type
GROUP BY a.symbol, a.data_type
