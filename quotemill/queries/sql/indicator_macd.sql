-- Until bar 33 the signal column accumulates the sum of the line.
WITH RECURSIVE b AS MATERIALIZED ${numbered_bars}, rates (fixed, kf, ks) AS (
    VALUES (false, 2 / 13, 2 / 27), (true, 0.15, 0.075)
), seeds AS (
    SELECT ticker, max(i) AS i, avg(close) FILTER (i >= 14) AS fast, avg(close) AS slow
    FROM b WHERE i <= 25 GROUP BY ticker HAVING max(i) = 25
), smoothed AS (
    SELECT ticker, i, fixed, kf, ks, fast, slow, fast - slow AS signal FROM seeds, rates
    UNION ALL
    SELECT b.ticker, b.i, fixed, kf, ks, fast + kf * (close - fast) AS f, slow + ks * (close - slow) AS l,
           CASE WHEN b.i < 33 THEN signal + (f - l)
                WHEN b.i = 33 THEN (signal + (f - l)) / 9
                ELSE signal + 0.2 * (f - l - signal) END
    FROM smoothed s JOIN b ON b.ticker = s.ticker AND b.i = s.i + 1
), lines AS (
    SELECT ticker, i, fixed, fast - slow AS line, signal FROM smoothed WHERE i >= 33
)
SELECT b.ticker, date, s.line AS macd, s.signal AS macdsignal, s.line - s.signal AS macdhist,
       x.line AS macd_fix, x.signal AS macdsignal_fix, x.line - x.signal AS macdhist_fix
FROM b
LEFT JOIN lines s ON s.ticker = b.ticker AND s.i = b.i AND NOT s.fixed
LEFT JOIN lines x ON x.ticker = b.ticker AND x.i = b.i AND x.fixed
