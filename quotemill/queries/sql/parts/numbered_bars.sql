-- The current bars of all tickers from 2000, numbered from 0 in i.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i
FROM ${current_bars}
WHERE date >= DATE '2000-01-01'
