-- Before a stage is seeded, its column accumulates the sum of its inputs.
WITH RECURSIVE b AS MATERIALIZED ${numbered_bars}, smoothed AS (
    SELECT ticker, max(i) AS i, avg(close) AS e1, avg(close) AS e2, 0::DOUBLE AS e3
    FROM b WHERE i <= 29 GROUP BY ticker HAVING max(i) = 29
    UNION ALL
    SELECT b.ticker, b.i, e1 + (close - e1) * 2 / 31 AS n1,
           CASE WHEN b.i < 58 THEN e2 + n1 WHEN b.i = 58 THEN (e2 + n1) / 30 ELSE e2 + (n1 - e2) * 2 / 31 END AS n2,
           CASE WHEN b.i < 58 THEN 0 WHEN b.i < 87 THEN e3 + n2 WHEN b.i = 87 THEN (e3 + n2) / 30
                ELSE e3 + (n2 - e3) * 2 / 31 END
    FROM smoothed s JOIN b ON b.ticker = s.ticker AND b.i = s.i + 1
)
SELECT ticker, date,
       CASE WHEN i < 88 THEN NULL WHEN lag(e3) OVER w = 0 THEN 0 ELSE 100 * (e3 / lag(e3) OVER w - 1) END AS trix
FROM b LEFT JOIN smoothed USING (ticker, i)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
