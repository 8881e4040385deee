-- Latest session closed at least 15 minutes before each run time, within 45 days.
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
runs AS (SELECT DISTINCT updated_at_utc AS a FROM run_outcomes),
best AS (
  SELECT r.a, arg_max(s.session_date, s.market_close) AS session_date, max(s.market_close) AS market_close
  FROM runs r JOIN sessions s ON s.market_close <= r.a - INTERVAL 15 MINUTE
   AND s.session_date >= CAST(timezone('UTC', r.a) AS DATE) - 45
  GROUP BY r.a
)
SELECT timezone('UTC', r.a) AS as_of, b.session_date, timezone('UTC', b.market_close) AS market_close,
       date_trunc('day', timezone('UTC', b.market_close) - INTERVAL 10 YEAR) AS window_start
FROM runs r LEFT JOIN best b USING (a)
