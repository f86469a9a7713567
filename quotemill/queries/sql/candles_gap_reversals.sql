SELECT ticker, date,
       if(kick, 100 * k0.s, 0) AS cdlkicking,
       if(kick, if(k0.b > k1.b, 100 * k0.s, 100 * k1.s), 0) AS cdlkickingbylength,
       CASE WHEN dojis AND k1.bot > k2.top AND k0.top < k1.top THEN -100
            WHEN dojis AND k1.top < k2.bot AND k0.bot > k1.bot THEN 100
            ELSE 0 END AS cdltristar
FROM (
    SELECT *, n >= 12 AND k2.b <= k2.tiny AND k1.b <= k2.tiny AND k0.b <= k2.tiny AS dojis,
           n >= 11 AND k0.s != k1.s AND (k0.w AND k0.l > k1.h OR NOT k0.w AND k0.h < k1.l)
               AND k1.b > k1.ab AND k1.us < k1.tiny AND k1.ls < k1.tiny
               AND k0.b > k0.ab AND k0.us < k0.tiny AND k0.ls < k0.tiny AS kick
    FROM ${candle_frames}
)
