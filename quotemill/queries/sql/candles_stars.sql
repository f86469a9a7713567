SELECT ticker, date,
       if(n >= 11 AND k1.b > k1.ab AND k0.b <= k0.tiny
          AND (k1.w AND k0.bot > k1.top OR NOT k1.w AND k0.top < k1.bot), -100 * k1.s, 0) AS cdldojistar,
       if(evening AND k1.b <= k1.ab, -100, 0) AS cdleveningstar,
       if(morning AND k1.b <= k1.ab, 100, 0) AS cdlmorningstar,
       if(evening AND k1.b <= k1.tiny, -100, 0) AS cdleveningdojistar,
       if(morning AND k1.b <= k1.tiny, 100, 0) AS cdlmorningdojistar,
       if(k1.l > k0.h AND k1.l > k2.h, cdleveningdojistar, 0) + if(k1.h < k0.l AND k1.h < k2.l, cdlmorningdojistar, 0)
           AS cdlabandonedbaby
FROM (
    SELECT *, n >= 12 AND k2.b > k2.ab AND k0.b > k0.ab AS framed,
           framed AND k2.w AND k1.bot > k2.top AND NOT k0.w AND k0.c < k2.c AS evening,
           framed AND NOT k2.w AND k1.top < k2.bot AND k0.w AND k0.c > k2.c AS morning
    FROM ${candle_frames}
)
