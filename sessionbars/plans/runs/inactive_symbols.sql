-- Symbols to skip: stale for 30 days and confirmed inactive by the latest status lookup.
WITH last AS (SELECT symbol, max(timestamp) AS last_bar FROM minute_bars GROUP BY symbol),
chk AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY checked_at_utc DESC, check_id DESC) AS rn
                 FROM asset_status_checks WHERE checked_at_utc <= TIMESTAMPTZ '2025-08-01 00:00:00+00') WHERE rn = 1
)
SELECT l.symbol, timezone('UTC', l.last_bar) AS last_bar_utc,
       COALESCE(l.last_bar <= TIMESTAMPTZ '2025-08-01 00:00:00+00' - INTERVAL 30 DAY
                AND c.symbol IS NOT NULL
                AND lower(regexp_replace(c.status, '\s', '', 'g')) = 'inactive'
                AND c.checked_at_utc >= l.last_bar, FALSE) AS skip
FROM last l LEFT JOIN chk c USING (symbol)
