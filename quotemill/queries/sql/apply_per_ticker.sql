WITH RECURSIVE b AS MATERIALIZED ${numbered_bars}, ema AS (
    SELECT ticker, max(i) AS i, avg(close) AS e FROM b WHERE i <= 29 GROUP BY ticker HAVING max(i) = 29
    UNION ALL
    SELECT b.ticker, b.i, e + (close - e) * 2 / 31 FROM ema JOIN b ON b.ticker = ema.ticker AND b.i = ema.i + 1
)
SELECT ticker, date, i::INT AS bar_number, e AS ema30 FROM b LEFT JOIN ema USING (ticker, i)
