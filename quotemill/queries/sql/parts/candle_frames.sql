-- Each bar (k0) and the four before it, with prices, body b, shadows us and ls, colour w and yardsticks.
-- n is the number of directly preceding bars that, like this one, have all their prices.
WITH shaped AS (
    SELECT ticker, date, i, open AS o, high AS h, low AS l, close AS c, abs(close - open) AS b,
           greatest(open, close) AS top, least(open, close) AS bot, high - top AS us, bot - low AS ls
    FROM ${numbered_bars}
), measured AS (
    SELECT ticker, date, i,
           i - 1 - coalesce(max(i) FILTER (o + h + l IS NULL) OVER (PARTITION BY ticker ORDER BY i), -1) AS n,
           struct_pack(o, h, l, c, b, top, bot, us, ls, w := c >= o, s := CASE WHEN c >= o THEN 1 ELSE -1 END,
                       ab := avg(b) OVER ten, tiny := 0.1 * avg(h - l) OVER ten, ss := avg(us + ls) OVER ten / 2,
                       eq := 0.05 * avg(h - l) OVER five, near := 0.2 * avg(h - l) OVER five,
                       far := 0.6 * avg(h - l) OVER five) AS k0
    FROM shaped
    WINDOW ten AS (PARTITION BY ticker ORDER BY i ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
           five AS (PARTITION BY ticker ORDER BY i ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT *, lag(k0, 1) OVER w AS k1, lag(k0, 2) OVER w AS k2, lag(k0, 3) OVER w AS k3, lag(k0, 4) OVER w AS k4
FROM measured
WINDOW w AS (PARTITION BY ticker ORDER BY i)
