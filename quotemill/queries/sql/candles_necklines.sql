SELECT ticker, date,
       if(n >= 11 AND k1.b > k1.ab AND k1.w AND NOT k0.w AND k0.o > k1.h AND k1.o < k0.c AND k0.c < k1.c, -100, 0)
           AS cdldarkcloudcover,
       if(rebound AND abs(k0.c - k1.l) <= k1.eq, -100, 0) AS cdlonneck,
       if(rebound AND k0.c BETWEEN k1.c AND k1.c + k1.eq, -100, 0) AS cdlinneck,
       if(rebound AND k1.c + k1.eq < k0.c AND k0.c <= k1.c + k1.b / 2, -100, 0) AS cdlthrusting,
       if(rebound AND k0.b > k0.ab AND k1.c + k1.b / 2 < k0.c AND k0.c < k1.o, 100, 0) AS cdlpiercing
FROM (SELECT *, n >= 11 AND k1.b > k1.ab AND NOT k1.w AND k0.w AND k0.o < k1.l AS rebound FROM ${candle_frames})
