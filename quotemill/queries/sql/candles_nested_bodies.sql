SELECT ticker, date,
       if(n >= 2 AND k0.s != k1.s AND k1.top < k0.top AND k1.bot > k0.bot, 100 * k0.s, 0) AS cdlengulfing,
       if(n >= 3 AND k1.s != k2.s AND k2.top < k1.top AND k2.bot > k1.bot AND k1.s * (k0.c - k1.c) > 0,
          100 * k1.s, 0) AS cdl3outside,
       if(held AND k0.b <= k0.ab, -100 * k1.s, 0) AS cdlharami,
       if(held AND k0.b <= k0.tiny, -100 * k1.s, 0) AS cdlharamicross,
       if(held AND k0.b <= k0.ab AND NOT k0.w AND NOT k1.w, 100, 0) AS cdlhomingpigeon,
       if(n >= 12 AND k2.b > k2.ab AND k1.b <= k1.ab AND k1.top < k2.top AND k1.bot > k2.bot
          AND k0.s != k2.s AND k0.s * (k0.c - k2.o) > 0, -100 * k2.s, 0) AS cdl3inside
FROM (SELECT *, n >= 11 AND k1.b > k1.ab AND k0.top < k1.top AND k0.bot > k1.bot AS held FROM ${candle_frames})
