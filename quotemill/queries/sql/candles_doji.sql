SELECT ticker, date,
       if(doji, 100, 0) AS cdldoji,
       if(doji AND us < tiny AND ls > tiny, 100, 0) AS cdldragonflydoji,
       if(doji AND ls < tiny AND us > tiny, 100, 0) AS cdlgravestonedoji,
       if(doji AND (us > b OR ls > b), 100, 0) AS cdllongleggeddoji,
       if(doji AND us < tiny AND ls > 2 * b, 100, 0) AS cdltakuru,
       if(doji AND us > b AND ls > b AND bot <= (h + l) / 2 + near AND top >= (h + l) / 2 - near, 100, 0)
           AS cdlrickshawman
FROM (SELECT ticker, date, k0.*, n >= 10 AND k0.b <= k0.tiny AS doji FROM ${candle_frames})
