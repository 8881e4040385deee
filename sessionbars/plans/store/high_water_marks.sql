-- Resume point per series; adjusted series pulled back to the ten-session overlap.
WITH exc AS (
  SELECT DISTINCT calendar, tz, exception_date, kind, early_close_local
  FROM calendar_exceptions WHERE calendar = 'XNYS'
),
days AS (
  SELECT CAST(d AS DATE) AS session_date
  FROM range((SELECT make_date(year(min(exception_date)), 1, 1) FROM exc)::TIMESTAMP,
             (SELECT make_date(year(max(exception_date)), 12, 31) FROM exc)::TIMESTAMP + INTERVAL 1 DAY,
             INTERVAL 1 DAY) AS t(d)
),
sessions AS (
  SELECT d.session_date,
         timezone('America/New_York', d.session_date + TIME '09:30') AS market_open,
         timezone('America/New_York', d.session_date + COALESCE(CAST(e.early_close_local AS TIME), TIME '16:00')) AS market_close
  FROM days d LEFT JOIN exc e ON e.exception_date = d.session_date AND e.kind = 'early_close'
  WHERE isodow(d.session_date) <= 5
    AND d.session_date NOT IN (SELECT exception_date FROM exc WHERE kind = 'closed')
),
done AS (SELECT * FROM sessions WHERE market_close <= TIMESTAMPTZ '2025-07-24 00:00:00+00' - INTERVAL 15 MINUTE),
overlap AS (SELECT min(market_open) AS refresh_start FROM (SELECT market_open FROM done ORDER BY session_date DESC LIMIT 10)),
ser AS (SELECT DISTINCT symbol, data_type FROM minute_bars),
last AS (SELECT symbol, data_type, max(timestamp) AS last_stored FROM minute_bars WHERE received_at < TIMESTAMPTZ '2025-07-24 00:00:00+00' GROUP BY symbol, data_type),
marks AS (
  SELECT r.symbol, r.data_type, l.last_stored,
         COALESCE(l.last_stored + INTERVAL 1 MINUTE, TIMESTAMPTZ '2025-07-24 00:00:00+00' - INTERVAL 3 YEAR) AS resume
  FROM ser r LEFT JOIN last l USING (symbol, data_type)
),
hwm AS (
  SELECT symbol, data_type, last_stored,
         CASE WHEN data_type = 'adjusted'
              THEN greatest(TIMESTAMPTZ '2025-07-24 00:00:00+00' - INTERVAL 3 YEAR, least(resume, (SELECT refresh_start FROM overlap)))
              ELSE resume END AS resume_from
  FROM marks
)
SELECT symbol, data_type, timezone('UTC', last_stored) AS last_stored, timezone('UTC', resume_from) AS resume_from FROM hwm
