SELECT ticker, date,
       CASE WHEN twins AND k1.bot > k2.top AND k0.bot > k2.top THEN 100
            WHEN twins AND k1.top < k2.bot AND k0.top < k2.bot THEN -100
            ELSE 0 END AS cdlgapsidesidewhite,
       CASE WHEN n < 7 OR abs(k1.b - k0.b) >= k1.near THEN 0
            WHEN k1.bot > k2.top AND k1.w AND NOT k0.w
                 AND k2.top < k0.c AND k0.c < k1.o AND k1.o < k0.o AND k0.o < k1.c THEN 100
            WHEN k1.top < k2.bot AND NOT k1.w AND k0.w
                 AND k2.bot > k0.c AND k0.c > k1.o AND k1.o > k0.o AND k0.o > k1.c THEN -100
            ELSE 0 END AS cdltasukigap,
       CASE WHEN n < 2 THEN 0
            WHEN k2.w AND k1.w AND NOT k0.w
                 AND k2.o < k0.c AND k0.c < k2.c AND k2.c < k1.o AND k1.o < k0.o AND k0.o < k1.c THEN 100
            WHEN NOT k2.w AND NOT k1.w AND k0.w
                 AND k2.o > k0.c AND k0.c > k2.c AND k2.c > k1.o AND k1.o > k0.o AND k0.o > k1.c THEN -100
            ELSE 0 END AS cdlxsidegap3methods
FROM (
    SELECT *, n >= 7 AND k1.w AND k0.w AND abs(k0.b - k1.b) <= k1.near AND abs(k0.o - k1.o) <= k1.near / 4 AS twins
    FROM ${candle_frames}
)
