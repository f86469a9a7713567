WITH setups AS (
    SELECT ticker, date, i, n, k0.c AS close, k1.h AS h1, k1.l AS l1, modified,
           CASE WHEN (k1.h < k2.h AND k1.l > k2.l AND (NOT modified OR k2.h < k3.h AND k2.l > k3.l)) IS NOT TRUE
                    THEN NULL
                WHEN k0.h < k1.h AND k0.l < k1.l AND (NOT modified OR k2.c <= k2.l + k2.near) THEN 1
                WHEN k0.h > k1.h AND k0.l > k1.l AND (NOT modified OR k2.c >= k2.h - k2.near) THEN -1
           END AS side
    FROM (SELECT *, unnest([false, true]) AS modified FROM ${candle_frames})
), pending AS (
    SELECT *, last_value(CASE WHEN side IS NOT NULL THEN struct_pack(i, side, h1, l1) END IGNORE NULLS)
                  OVER (PARTITION BY ticker, modified ORDER BY i) AS latest
    FROM setups
), signals AS (
    SELECT ticker, date, modified,
           CASE WHEN n < if(modified, 10, 5) THEN 0
                WHEN side IS NOT NULL THEN 100 * side
                WHEN i - latest.i <= 3 AND i = min(i)
                     FILTER (side IS NULL AND if(latest.side = 1, close > latest.h1, close < latest.l1))
                     OVER (PARTITION BY ticker, modified, latest.i) THEN 200 * latest.side
                ELSE 0 END AS signal
    FROM pending
)
SELECT ticker, date, max(signal) FILTER (NOT modified) AS cdlhikkake, max(signal) FILTER (modified) AS cdlhikkakemod
FROM signals
GROUP BY ticker, date
