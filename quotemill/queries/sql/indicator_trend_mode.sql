WITH measured AS (
    SELECT *, list_sum(list_reverse(list(close) OVER (w ROWS 49 PRECEDING))[:n]) / n AS a,
           phase - lag(phase) OVER w AS step,
           sine > leadsine AND lag(sine <= leadsine) OVER w OR sine < leadsine AND lag(sine >= leadsine) OVER w
               AS crossed
    FROM ${numbered_bars} LEFT JOIN ${cycle_phases} USING (ticker, i)
    WINDOW w AS (PARTITION BY ticker ORDER BY i)
), aged AS (
    SELECT *, (4 * a + 3 * lag(a) OVER h + 2 * lag(a, 2) OVER h + lag(a, 3) OVER h) / 10 AS t,
           i + 1 - coalesce(max(i) FILTER (crossed) OVER h, 37) AS age
    FROM measured
    WINDOW h AS (PARTITION BY ticker ORDER BY i)
)
SELECT ticker, date,
       CASE WHEN i < 63 THEN 0
            WHEN t != 0 AND abs(s - t) >= 0.015 * abs(t) THEN 1
            WHEN age < sp / 2 OR step > 0.67 * 360 / sp AND step < 1.5 * 360 / sp THEN 0
            ELSE 1 END AS ht_trendmod
FROM aged
