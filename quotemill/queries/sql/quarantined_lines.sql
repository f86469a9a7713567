SELECT line_id, ticker, exchange_zone, line
FROM bar_lines
WHERE line_id IN (SELECT line_id FROM ${ingest_bar_files} WHERE status = 'malformed')
