-- Runs of failed dates among each output's own report dates.
WITH days AS (
  SELECT symbol, data_type, bar_interval, CAST(report_folder AS DATE) AS day, bool_or(status IS DISTINCT FROM 'ok') AS failed
  FROM report_history
  WHERE report_name = 'validation_summary' AND NOT detailed AND regexp_full_match(report_folder, '\d{4}-\d{2}-\d{2}')
  GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY symbol, data_type, bar_interval, failed ORDER BY day) AS run,
         lead(day) OVER w AS next_day
  FROM days WINDOW w AS (PARTITION BY symbol, data_type, bar_interval ORDER BY day)
)
SELECT symbol, data_type, bar_interval, min(day) AS first_failed, max(day) AS last_failed, count(*) AS failed_reports,
       arg_max_null(next_day, day) AS recovered_on
FROM numbered WHERE failed GROUP BY symbol, data_type, bar_interval, run
