-- Downloaded lines are numbered above every landed bar, and together they take the place of the table bars.
WITH versions AS (
    SELECT *, 'stored' AS source FROM ${current_bars}
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, status), line_id + (1::HUGEINT << 64) AS bar_id, 'download' AS source
    FROM ${ingest_bar_files}
    WHERE status = 'ok'
), merged AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
)
SELECT features.*, source
FROM (WITH bars AS (FROM merged) FROM ${price_features}) AS features JOIN merged USING (ticker, date)
