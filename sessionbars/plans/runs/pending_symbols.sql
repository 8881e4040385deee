-- Series whose latest Parquet outcome is not a success for the target session.
SELECT symbol, data_type, status AS latest_status, NOT (status = 'success' AND target_session_utc = TIMESTAMPTZ '2025-07-31 20:00:00+00') AS pending
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, data_type ORDER BY updated_at_utc DESC, outcome_id DESC) AS rn
      FROM run_outcomes WHERE storage_format = 'parquet') WHERE rn = 1
