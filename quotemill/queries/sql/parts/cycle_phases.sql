-- The dominant cycle's phase from bar 37, reported or not.
WITH RECURSIVE framed AS (
    SELECT ticker, i, s, sp, floor(sp + 0.5)::INT AS n,
           list_reverse(list(s) OVER (PARTITION BY ticker ORDER BY i ROWS 49 PRECEDING)) AS back
    FROM ${cycle_measurements}
    WHERE first_bar = 37
), summed AS (
    SELECT * EXCLUDE (back),
           list_sum([sin(radians(360 * k / n)) * back[k + 1] FOR k IN range(n)]) AS a,
           list_sum([cos(radians(360 * k / n)) * back[k + 1] FOR k IN range(n)]) AS b
    FROM framed
), cleaned AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN abs(a) > 1e-10 * abs(s) THEN a ELSE 0 END AS a,
                      CASE WHEN abs(b) > 1e-10 * abs(s) THEN b ELSE 0 END AS b)
    FROM summed
), phases AS (
    SELECT ticker, i - 1 AS i, 0::DOUBLE AS phase FROM cleaned WHERE i = 37
    UNION ALL
    SELECT ticker, i, CASE WHEN angle > 315 THEN angle - 360 ELSE angle END
    FROM (
        SELECT c.ticker, c.i,
               CASE WHEN b = 0 THEN phase + 90 * sign(a) ELSE degrees(atan(a / b)) END
                   + (90 + 360 / sp) + CASE WHEN b < 0 THEN 180 ELSE 0 END AS angle
        FROM phases p JOIN cleaned c ON c.ticker = p.ticker AND c.i = p.i + 1
    )
)
SELECT ticker, i, s, sp, n, phase, sin(radians(phase)) AS sine, sin(radians(phase + 45)) AS leadsine
FROM cleaned JOIN phases USING (ticker, i)
