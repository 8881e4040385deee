-- Previous validation report rows not recomputed, plus the current run's rows.
WITH prev AS (SELECT * FROM report_history WHERE report_name = 'validation_summary' AND report_folder = '2025-07-30'),
cur AS (SELECT * FROM report_history WHERE report_name = 'validation_summary' AND report_folder = '2025-07-31')
SELECT * FROM prev WHERE symbol NOT IN (SELECT symbol FROM cur)
UNION ALL
SELECT * FROM cur
