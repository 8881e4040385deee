-- Collector retention windows for every recorded run time.
SELECT timezone('UTC', a) AS as_of,
       date_trunc('day', timezone('UTC', a) - INTERVAL 10 YEAR) AS long_start,
       timezone('UTC', a) - INTERVAL 3 YEAR AS minute_start,
       timezone('UTC', a) - INTERVAL 15 MINUTE AS minute_end,
       timezone('UTC', a) - INTERVAL 1095 DAY AS legacy_start,
       timezone('UTC', a) - INTERVAL 30 MINUTE AS legacy_end
FROM (SELECT DISTINCT updated_at_utc AS a FROM run_outcomes)
