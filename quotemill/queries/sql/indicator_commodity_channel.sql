WITH framed AS (
    SELECT ticker, date, tp, list(tp) OVER w AS tps, list_sum(tps) / 14 AS m
    FROM (SELECT *, (high + low + close) / 3 AS tp FROM ${numbered_bars})
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
)
SELECT ticker, date,
       CASE WHEN list_count(tps) < 14 THEN NULL
            WHEN list_min(tps) = list_max(tps) THEN 0
            ELSE (tp - m) / (0.015 * list_avg([abs(x - m) FOR x IN tps])) END AS cci
FROM framed
