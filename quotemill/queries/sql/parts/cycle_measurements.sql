-- The homodyne discriminator, started on bar 12 and again on bar 37. Lists hold a series' last seven values.
WITH RECURSIVE b AS MATERIALIZED (
    SELECT ticker, i, (4 * close + 3 * lag(close) OVER w + 2 * lag(close, 2) OVER w + lag(close, 3) OVER w) / 10 AS x
    FROM ${numbered_bars}
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
), state AS (
    SELECT ticker, i + 1 AS first_bar, i, zeros AS s, zeros AS d, zeros AS qa, zeros AS ia,
           z AS ib, z AS qb, z AS re, z AS im, z AS p, z AS sp
    FROM (SELECT *, 0::DOUBLE AS z, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS zeros FROM b WHERE i IN (11, 36))
    UNION ALL (
        WITH priced AS (
            SELECT t.* REPLACE (b.i AS i, [x] || s[:6] AS s), 0.075 * p + 0.54 AS gain
            FROM state t JOIN b ON b.ticker = t.ticker AND b.i = t.i + 1
        ), detrended AS (
            SELECT * REPLACE (
                [(0.0962 * s[1] + 0.5769 * s[3] - 0.5769 * s[5] - 0.0962 * s[7]) * gain] || d[:6] AS d)
            FROM priced
        ), split AS (
            SELECT * REPLACE (
                [(0.0962 * d[1] + 0.5769 * d[3] - 0.5769 * d[5] - 0.0962 * d[7]) * gain] || qa[:6] AS qa,
                [d[4]] || ia[:6] AS ia)
            FROM detrended
        ), advanced AS (
            SELECT *,
                0.2 * (ia[1] - (0.0962 * qa[1] + 0.5769 * qa[3] - 0.5769 * qa[5] - 0.0962 * qa[7]) * gain)
                    + 0.8 * ib AS next_ib,
                0.2 * (qa[1] + (0.0962 * ia[1] + 0.5769 * ia[3] - 0.5769 * ia[5] - 0.0962 * ia[7]) * gain)
                    + 0.8 * qb AS next_qb
            FROM split
        ), turned AS (
            SELECT * REPLACE (0.2 * (next_ib * ib + next_qb * qb) + 0.8 * re AS re,
                              0.2 * (next_ib * qb - next_qb * ib) + 0.8 * im AS im)
            FROM advanced
        ), clamped AS (
            SELECT * REPLACE (0.2 * least(greatest(least(greatest(
                CASE WHEN im = 0 OR re = 0 THEN p ELSE 360 / degrees(atan(im / re)) END,
                0.67 * p), 1.5 * p), 6), 50) + 0.8 * p AS p)
            FROM turned
        )
        SELECT ticker, first_bar, i, s, d, qa, ia, next_ib, next_qb, re, im, p, 0.33 * p + 0.67 * sp FROM clamped
    )
)
SELECT ticker, first_bar, i, s[1] AS s, sp, ia[1] AS ia, qa[1] AS qa FROM state WHERE i >= first_bar
