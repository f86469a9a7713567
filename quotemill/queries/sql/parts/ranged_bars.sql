-- Each ticker's first unbroken run of bars with a high and a low, renumbered from 0, with their movement.
WITH started AS (
    SELECT *, min(i) FILTER (high + low IS NOT NULL) OVER (PARTITION BY ticker) AS first_i
    FROM ${numbered_bars}
), ended AS (
    SELECT *, min(i) FILTER (high + low IS NULL AND i > first_i) OVER (PARTITION BY ticker) AS gap_i
    FROM started
)
SELECT ticker, date, close, i - first_i AS i,
       high - lag(high) OVER w AS up,
       lag(low) OVER w - low AS down,
       greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) AS tr
FROM ended
WHERE i >= first_i AND (gap_i IS NULL OR i < gap_i)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
