WITH raw AS (
    SELECT ticker, date, i,
           CASE WHEN count(high + low) OVER five = 5 THEN coalesce(
               100 * (close - min(low) OVER five) / nullif(max(high) OVER five - min(low) OVER five, 0), 0)
           END AS k,
           CASE WHEN count(high + low) OVER wide = 14 THEN coalesce(
               -100 * (max(high) OVER wide - close) / nullif(max(high) OVER wide - min(low) OVER wide, 0), 0)
           END AS willr
    FROM ${numbered_bars}
    WINDOW five AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING),
           wide AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
), once AS (
    SELECT *, (lag(k, 2) OVER w + lag(k) OVER w + k) / 3 AS a
    FROM raw
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, CASE WHEN i >= 6 THEN k END AS fastk, a AS fastd, CASE WHEN i >= 8 THEN a END AS slowk,
       (lag(a, 2) OVER h + lag(a) OVER h + a) / 3 AS slowd, willr
FROM once
WINDOW h AS (PARTITION BY ticker ORDER BY date)
