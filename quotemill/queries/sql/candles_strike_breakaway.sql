SELECT ticker, date,
       CASE WHEN n < 8 THEN 0
            WHEN k3.w AND k2.w AND k1.w AND NOT k0.w AND k3.c < k2.c AND k2.c < k1.c
                 AND k2.o BETWEEN k3.o - k3.near AND k3.c + k3.near AND k1.o BETWEEN k2.o - k2.near AND k2.c + k2.near
                 AND k0.o > k1.c AND k0.c < k3.o THEN 100
            WHEN NOT (k3.w OR k2.w OR k1.w) AND k0.w AND k3.c > k2.c AND k2.c > k1.c
                 AND k2.o BETWEEN k3.c - k3.near AND k3.o + k3.near AND k1.o BETWEEN k2.c - k2.near AND k2.o + k2.near
                 AND k0.o < k1.c AND k0.c > k3.o THEN -100
            ELSE 0 END AS cdl3linestrike,
       CASE WHEN n < 14 OR k4.b <= k4.ab THEN 0
            WHEN NOT (k4.w OR k3.w OR k1.w) AND k0.w AND k3.h > k2.h AND k2.h > k1.h AND k3.l > k2.l AND k2.l > k1.l
                 AND k3.o < k0.c AND k0.c < k4.c THEN 100
            WHEN k4.w AND k3.w AND k1.w AND NOT k0.w AND k3.h < k2.h AND k2.h < k1.h AND k3.l < k2.l AND k2.l < k1.l
                 AND k3.o > k0.c AND k0.c > k4.c THEN -100
            ELSE 0 END AS cdlbreakaway
FROM ${candle_frames}
