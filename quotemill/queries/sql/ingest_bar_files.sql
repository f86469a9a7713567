WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM bar_lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-][01]\d:[0-5]\d')
                THEN try_cast(f[1] AS TIMESTAMPTZ) END AS instant,
           [try_cast(nullif(x, 'NaN') AS DOUBLE) FOR x IN f[2:]] AS v,
           [x IN ('', 'NaN') OR (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                 AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))
            FOR x IN f[2:]] AS readable
    FROM split
), judged AS (
    SELECT *, CASE WHEN starts_with(line, 'Date,') THEN 'header'
                   WHEN line IS NULL OR len(f) != 8 OR instant IS NULL OR list_contains(readable, false)
                        OR exchange_zone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'malformed'
                   WHEN v[4] IS NULL THEN 'no_close'
                   ELSE 'ok' END AS status
    FROM typed
), kept AS (
    SELECT line_id, ticker, status,
           CASE WHEN status IN ('ok', 'no_close') THEN timezone(exchange_zone, instant)::DATE END AS date,
           CASE WHEN status IN ('ok', 'no_close') THEN v END AS v
    FROM judged
)
SELECT line_id, ticker, status, date, v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close,
       v[5] AS volume, v[6] AS dividends, v[7] AS stock_splits
FROM kept
