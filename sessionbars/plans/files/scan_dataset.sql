-- Bar files named by an exporter pattern, with symbol, width and feed.
WITH files AS (
  SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base, count(*) FILTER (WHERE line_no > 1) AS data_rows
  FROM bar_file_lines GROUP BY file_name
),
scan AS (
  SELECT file_name,
         replace(CASE WHEN regexp_matches(base, '^(.+)_([0-9]+)min_sip_historical\.csv$') THEN regexp_extract(base, '^(.+)_([0-9]+)min_sip_historical\.csv$', 1)
                      ELSE regexp_extract(base, '^(.+)_([0-9]+)min_historical\.csv$', 1) END, '-', '/') AS symbol,
         CASE WHEN regexp_matches(base, '^(.+)_([0-9]+)min_sip_historical\.csv$') THEN regexp_extract(base, '^(.+)_([0-9]+)min_sip_historical\.csv$', 2)
              ELSE regexp_extract(base, '^(.+)_([0-9]+)min_historical\.csv$', 2) END || 'min' AS bar_interval,
         CASE WHEN regexp_matches(base, '^(.+)_([0-9]+)min_sip_historical\.csv$') THEN 'sip'
              WHEN regexp_matches(base, '^(.+)_([0-9]+)min_historical\.csv$') THEN 'legacy' END AS feed,
         CAST(data_rows AS BIGINT) AS data_rows
  FROM files
)
SELECT * FROM scan WHERE feed IS NOT NULL
