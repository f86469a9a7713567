SELECT ticker, date, close - base AS mom,
       CASE WHEN base = 0 THEN 0 ELSE 100 * ((close - base) / base) END AS roc,
       CASE WHEN base = 0 THEN 0 ELSE (close - base) / base END AS rocp,
       CASE WHEN base = 0 THEN 0 ELSE close / base END AS rocr,
       CASE WHEN base = 0 THEN 0 ELSE 100 * (close / base) END AS rocr100
FROM (SELECT *, lag(close, 10) OVER (PARTITION BY ticker ORDER BY date) AS base FROM ${numbered_bars})
