WITH typical AS (
    SELECT *, (high + low + close) / 3 AS tp,
           lag((high + low + close) / 3) OVER (PARTITION BY ticker ORDER BY date) AS tp1
    FROM ${numbered_bars}
), flows AS (
    SELECT ticker, date, count(tp + tp1 + volume) OVER w AS known,
           sum(CASE WHEN tp > tp1 THEN tp * volume ELSE 0 END) OVER w AS p,
           sum(CASE WHEN tp < tp1 THEN tp * volume ELSE 0 END) OVER w AS n
    FROM typical
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
)
SELECT ticker, date, CASE WHEN known < 14 THEN NULL WHEN p + n < 1 THEN 0 ELSE 100 * p / (p + n) END AS mfi
FROM flows
