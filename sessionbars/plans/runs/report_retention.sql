-- Report rows still within retention at 2025-07-31.
SELECT * FROM report_history
WHERE NOT regexp_full_match(report_folder, '\d{4}-\d{2}-\d{2}') OR try_strptime(report_folder, '%Y-%m-%d') IS NULL
   OR (NOT detailed AND DATE '2025-07-31' - CAST(try_strptime(report_folder, '%Y-%m-%d') AS DATE) <= 365)
   OR (detailed AND DATE '2025-07-31' - CAST(try_strptime(report_folder, '%Y-%m-%d') AS DATE) <= 30)
