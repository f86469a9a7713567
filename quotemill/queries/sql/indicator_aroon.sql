SELECT ticker, date,
       CASE WHEN count(low) OVER w = 15 THEN 100 * (14 - i + arg_max(i, (-low, i)) OVER w) / 14 END AS aroon_1,
       CASE WHEN count(high) OVER w = 15 THEN 100 * (14 - i + arg_max(i, (high, i)) OVER w) / 14 END AS aroon_2,
       aroon_2 - aroon_1 AS aroonosc
FROM ${numbered_bars}
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 14 PRECEDING)
