SELECT ticker, date,
       if(hangs AND k0.bot <= k1.l + k1.near, 100, 0) AS cdlhammer,
       if(hangs AND k0.bot >= k1.h - k1.near, -100, 0) AS cdlhangingman,
       if(stands AND k0.top < k1.bot, 100, 0) AS cdlinvertedhammer,
       if(stands AND k0.bot > k1.top, -100, 0) AS cdlshootingstar
FROM (
    SELECT *, n >= 11 AND k0.b < k0.ab AND k0.ls > k0.b AND k0.us < k0.tiny AS hangs,
              n >= 11 AND k0.b < k0.ab AND k0.us > k0.b AND k0.ls < k0.tiny AS stands
    FROM ${candle_frames}
)
