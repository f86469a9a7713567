SELECT ticker, date,
       if(two AND k1.c < k0.o AND k0.o < k1.o AND k2.o < k0.c AND k0.c < k2.c, -100, 0) AS cdl2crows,
       if(two AND k1.b <= k1.ab AND k0.o > k1.o AND k2.c < k0.c AND k0.c < k1.c, -100, 0) AS cdlupsidegap2crows,
       if(three AND n >= 13 AND k3.w AND k3.h > k2.c
          AND k2.c < k1.o AND k1.o < k2.o AND k1.c < k0.o AND k0.o < k1.o, -100, 0) AS cdl3blackrows,
       if(three AND abs(k1.o - k2.c) <= k2.eq AND abs(k0.o - k1.c) <= k1.eq, -100, 0) AS cdlidentical3crows
FROM (
    SELECT *, n >= 12 AND k2.b > k2.ab AND k2.w AND NOT k1.w AND NOT k0.w AND k1.c > k2.c AS two,
           n >= 12 AND NOT (k2.w OR k1.w OR k0.w) AND k2.c > k1.c AND k1.c > k0.c
               AND k2.c - k2.l < k2.tiny AND k1.c - k1.l < k1.tiny AND k0.c - k0.l < k0.tiny AS three
    FROM ${candle_frames}
)
