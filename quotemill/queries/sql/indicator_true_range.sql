WITH RECURSIVE b AS MATERIALIZED ${ranged_bars}, smoothed AS (
    SELECT ticker, max(i) AS i, max(date) AS date, avg(tr) AS atr
    FROM b WHERE i BETWEEN 1 AND 14 GROUP BY ticker HAVING max(i) = 14
    UNION ALL
    SELECT b.ticker, b.i, b.date, (13 * atr + tr) / 14
    FROM smoothed s JOIN b ON b.ticker = s.ticker AND b.i = s.i + 1
)
SELECT ticker, date, atr, CASE WHEN close = 0 THEN 0 * atr ELSE 100 * atr / close END AS natr
FROM ${numbered_bars} LEFT JOIN smoothed USING (ticker, date)
