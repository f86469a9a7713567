-- With no penetration allowed, no bar can be a mat hold.
SELECT ticker, date,
       CASE WHEN paused AND k4.w AND k0.w AND NOT (k3.w OR k2.w OR k1.w)
                 AND k3.c > k2.c AND k2.c > k1.c AND k0.o > k1.c AND k0.c > k4.c THEN 100
            WHEN paused AND NOT (k4.w OR k0.w) AND k3.w AND k2.w AND k1.w
                 AND k3.c < k2.c AND k2.c < k1.c AND k0.o < k1.c AND k0.c < k4.c THEN -100
            ELSE 0 END AS cdlrisefall3methods,
       0 AS cdlmathold
FROM (
    SELECT *, n >= 14 AND k4.b > k4.ab AND k3.b < k3.ab AND k2.b < k2.ab AND k1.b < k1.ab AND k0.b > k0.ab
                  AND greatest(k3.bot, k2.bot, k1.bot) < k4.h AND least(k3.top, k2.top, k1.top) > k4.l AS paused
    FROM ${candle_frames}
)
