SELECT ticker, date, close, close / nullif(lag(close, 30) OVER h, 0) AS growth_30d,
       CASE WHEN i >= 9 THEN list_sum(list(close) OVER (h ROWS 9 PRECEDING)) / 10 END AS sma10,
       CASE WHEN i >= 19 THEN list_sum(list(close) OVER (h ROWS 19 PRECEDING)) / 20 END AS sma20,
       rsi, CASE WHEN sma10 > sma20 THEN 1 ELSE 0 END AS growing_moving_average
FROM ${numbered_bars} JOIN ${indicator_relative_strength} USING (ticker, date)
WINDOW h AS (PARTITION BY ticker ORDER BY date)
QUALIFY lead(date) OVER h IS NULL
