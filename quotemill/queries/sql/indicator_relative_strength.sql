WITH RECURSIVE b AS MATERIALIZED (
    SELECT ticker, date, i, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change
    FROM ${numbered_bars}
), smoothed AS (
    SELECT ticker, max(i) AS i, sum(greatest(change, 0)) / 14 AS g, sum(greatest(-change, 0)) / 14 AS d
    FROM b WHERE i BETWEEN 1 AND 14 GROUP BY ticker HAVING max(i) = 14
    UNION ALL
    SELECT b.ticker, b.i, (13 * g + greatest(change, 0)) / 14, (13 * d + greatest(-change, 0)) / 14
    FROM smoothed s JOIN b ON b.ticker = s.ticker AND b.i = s.i + 1
), strength AS (
    SELECT ticker, date, i,
           CASE WHEN g + d = 0 THEN 0 ELSE 100 * g / (g + d) END AS rsi,
           CASE WHEN g + d = 0 THEN 0 ELSE 100 * (g - d) / (g + d) END AS cmo
    FROM b LEFT JOIN smoothed USING (ticker, i)
), placed AS (
    SELECT *, CASE WHEN max(rsi) OVER w - min(rsi) OVER w < 1e-9 THEN 0
                   ELSE 100 * (rsi - min(rsi) OVER w) / (max(rsi) OVER w - min(rsi) OVER w) END AS k
    FROM strength
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
)
SELECT ticker, date, rsi, cmo, CASE WHEN i >= 20 THEN k END AS fastk_rsi,
       CASE WHEN i >= 20 THEN avg(k) OVER (PARTITION BY ticker ORDER BY date ROWS 2 PRECEDING) END AS fastd_rsi
FROM placed
