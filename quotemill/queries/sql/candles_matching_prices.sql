SELECT ticker, date,
       if(n >= 11 AND k1.b > k1.ab AND k0.b > k0.ab AND k0.s != k1.s AND abs(k0.c - k1.c) <= k1.eq, 100 * k0.s, 0)
           AS cdlcounterattack,
       if(n >= 6 AND NOT k1.w AND NOT k0.w AND abs(k0.c - k1.c) <= k1.eq, 100, 0) AS cdlmatchinglow,
       if(n >= 11 AND k0.s != k1.s AND abs(k0.o - k1.o) <= k1.eq AND k0.b > k0.ab
          AND (k0.w AND k0.ls < k0.tiny OR NOT k0.w AND k0.us < k0.tiny), 100 * k0.s, 0) AS cdlseparatinglines,
       if(n >= 7 AND NOT k2.w AND k1.w AND NOT k0.w AND k1.l > k2.c AND abs(k0.c - k2.c) <= k2.eq, 100, 0)
           AS cdlsticksandwich
FROM ${candle_frames}
