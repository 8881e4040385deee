-- Per price type run summary for the target session.
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, data_type ORDER BY updated_at_utc DESC, outcome_id DESC) AS rn
                 FROM run_outcomes WHERE target_session_utc = TIMESTAMPTZ '2025-07-31 20:00:00+00') WHERE rn = 1
),
per AS (
  SELECT data_type, count(*) FILTER (WHERE status = 'success') AS ok, count(*) FILTER (WHERE status <> 'success') AS bad,
         COALESCE(sum(added_rows) FILTER (WHERE status = 'success'), 0) AS added
  FROM last GROUP BY data_type
)
SELECT data_type, CAST(ok AS BIGINT) AS successful_symbols, CAST(bad AS BIGINT) AS failed_symbols, CAST(added AS BIGINT) AS added_rows,
       CASE WHEN (SELECT max(bad) FROM per) > 0 THEN 'failed' ELSE 'success' END AS run_status
FROM per
