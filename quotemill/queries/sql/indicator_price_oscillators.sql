WITH means AS (
    SELECT ticker, date, i,
           CASE WHEN i >= 25 THEN avg(close) OVER (w ROWS 11 PRECEDING) END AS fast,
           CASE WHEN i >= 25 THEN avg(close) OVER (w ROWS 25 PRECEDING) END AS slow
    FROM ${numbered_bars}
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, fast - slow AS apo,
       CASE WHEN slow = 0 THEN 0 ELSE 100 * (fast - slow) / slow END AS ppo,
       CASE WHEN i >= 33 THEN fast - slow END AS macd_ext,
       CASE WHEN i >= 33 THEN avg(fast - slow) OVER (PARTITION BY ticker ORDER BY date ROWS 8 PRECEDING) END
           AS macdsignal_ext,
       macd_ext - macdsignal_ext AS macdhist_ext
FROM means
