SELECT ticker,
       count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'no_close') AS no_close_lines,
       count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       max(date) FILTER (status = 'ok') AS last_date
FROM ${ingest_bar_files}
GROUP BY ticker
