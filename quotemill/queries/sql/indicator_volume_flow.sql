WITH RECURSIVE b AS MATERIALIZED (
    SELECT *, CASE WHEN high > low THEN volume * ((close - low) - (high - close)) / (high - low)
                   WHEN high <= low THEN 0 * volume END AS flow
    FROM ${numbered_bars}
), accumulated AS (
    SELECT ticker, min(i) AS i, 1 AS n, arg_min(flow, i) AS ad, arg_min(flow, i) AS fast, arg_min(flow, i) AS slow
    FROM b WHERE flow IS NOT NULL GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.i, n + 1, ad + flow, fast + 0.5 * (ad + flow - fast), slow + 2 / 11 * (ad + flow - slow)
    FROM accumulated a JOIN b ON b.ticker = a.ticker AND b.i = a.i + 1
    WHERE flow IS NOT NULL
), balance AS (
    SELECT ticker, min(i) AS i, arg_min(close, i) AS c, arg_min(volume, i) AS obv
    FROM b WHERE volume IS NOT NULL GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.i, close, obv + sign(close - c) * volume
    FROM balance a JOIN b ON b.ticker = a.ticker AND b.i = a.i + 1
    WHERE volume IS NOT NULL
)
SELECT ticker, date, ad, CASE WHEN n >= 10 THEN fast - slow END AS adosc, obv
FROM b LEFT JOIN accumulated USING (ticker, i) LEFT JOIN balance USING (ticker, i)
