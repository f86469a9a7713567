SELECT ticker, date,
       if(n >= 12 AND NOT (k2.w OR k1.w OR k0.w) AND k2.b > k2.ab AND k2.ls > k2.b AND k1.b < k2.b
          AND k2.c < k1.o AND k1.o <= k2.h AND k2.l <= k1.l AND k1.l < k2.c AND k1.ls > k1.tiny
          AND k0.b < k0.ab AND k0.us < k0.tiny AND k0.ls < k0.tiny AND k0.l > k1.l AND k0.h < k1.h, 100, 0)
           AS cdl3starsinsouth,
       if(n >= 13 AND NOT (k3.w OR k2.w OR k1.w OR k0.w)
          AND k3.us < k3.tiny AND k3.ls < k3.tiny AND k2.us < k2.tiny AND k2.ls < k2.tiny
          AND k1.o < k2.c AND k2.c < k1.h AND k1.h < k0.h AND k1.us > k1.tiny AND k0.l < k1.l, 100, 0)
           AS cdlconcealbabyswall,
       if(n >= 14 AND NOT (k4.w OR k3.w OR k2.w OR k1.w) AND k4.o > k3.o AND k3.o > k2.o
          AND k4.c > k3.c AND k3.c > k2.c AND k1.us > k1.tiny AND k0.w AND k0.o > k1.o AND k0.c > k1.h, 100, 0)
           AS cdlladderbottom,
       if(n >= 12 AND NOT (k2.w OR k1.w) AND k2.b > k2.ab AND k1.c > k2.c AND k1.o <= k2.o AND k1.l < k2.l
          AND k0.w AND k0.b < k0.ab AND k0.o > k1.l, 100, 0) AS cdlunique3river
FROM ${candle_frames}
