WITH stored AS ${current_bars}, changes AS (
    SELECT * FROM ${ingest_bar_files}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_id DESC) = 1
)
SELECT ticker, date, c.open, c.high, c.low, c.close, c.volume,
       CASE WHEN s.bar_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM changes c LEFT JOIN stored s USING (ticker, date)
UNION ALL
SELECT ticker, date, open, high, low, close, volume, 'kept' FROM stored ANTI JOIN changes USING (ticker, date)
