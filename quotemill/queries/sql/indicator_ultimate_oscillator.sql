WITH moves AS (
    SELECT *, close - least(low, c1) AS bp, greatest(high - low, abs(high - c1), abs(low - c1)) AS tr
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS c1 FROM ${numbered_bars})
)
SELECT ticker, date,
       CASE WHEN i >= 28 AND count(high + low) OVER w28 = 28 THEN 100 * (
           4 * coalesce(sum(bp) OVER w7 / nullif(sum(tr) OVER w7, 0), 0)
           + 2 * coalesce(sum(bp) OVER w14 / nullif(sum(tr) OVER w14, 0), 0)
           + coalesce(sum(bp) OVER w28 / nullif(sum(tr) OVER w28, 0), 0)) / 7
       END AS ultosc
FROM moves
WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
       w14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING),
       w28 AS (PARTITION BY ticker ORDER BY date ROWS 27 PRECEDING)
