-- Universe, provider and file spellings of every bar-table symbol.
SELECT symbol, replace(replace(symbol, '.', '/'), '-', '/') AS universe,
       replace(replace(replace(symbol, '.', '/'), '-', '/'), '/', '.') AS provider,
       replace(replace(replace(symbol, '.', '/'), '-', '/'), '/', '-') AS file
FROM (SELECT symbol FROM minute_bars UNION SELECT symbol FROM halfhour_bars)
