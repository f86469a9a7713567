-- Until bar 27 the column a accumulates the sum of dx.
WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS p,
              CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS m
    FROM ${ranged_bars}
), smoothed AS (
    SELECT ticker, max(i) AS i, max(date) AS date, sum(p) AS wp, sum(m) AS wm, sum(tr) AS wt,
           NULL::DOUBLE AS dx, 0::DOUBLE AS a
    FROM b WHERE i BETWEEN 1 AND 13 GROUP BY ticker HAVING max(i) = 13
    UNION ALL
    SELECT b.ticker, b.i, b.date, wp * 13 / 14 + p AS np, wm * 13 / 14 + m AS nm, wt * 13 / 14 + tr,
           CASE WHEN np + nm = 0 THEN 0 ELSE 100 * abs(np - nm) / (np + nm) END AS ndx,
           CASE WHEN b.i < 27 THEN a + ndx WHEN b.i = 27 THEN (a + ndx) / 14 ELSE (13 * a + ndx) / 14 END
    FROM smoothed s JOIN b ON b.ticker = s.ticker AND b.i = s.i + 1
), reported AS (
    SELECT ticker, date, wp AS dm, wm AS minus_di,
           CASE WHEN i < 14 THEN NULL WHEN wt = 0 THEN 0 ELSE 100 * wp / wt END AS plus_di, dx,
           CASE WHEN i >= 27 THEN a END AS adx,
           CASE WHEN i >= 40 THEN (a + lag(a, 13) OVER (PARTITION BY ticker ORDER BY i)) / 2 END AS adxr
    FROM smoothed
)
SELECT ticker, date, dm, minus_di, plus_di, dx, adx, adxr
FROM ${numbered_bars} LEFT JOIN reported USING (ticker, date)
