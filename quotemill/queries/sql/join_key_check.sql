SELECT table_name, key_text, date, count(*) AS row_count,
       count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values
FROM (
    SELECT 'bars', ticker, date, close FROM bars
    UNION ALL SELECT 'index_bars', symbol, date, close FROM index_bars
    UNION ALL SELECT 'macro_obs', series_id, date, value FROM macro_obs
) AS landed (table_name, key_text, date, value)
GROUP BY table_name, key_text, date
HAVING count(*) > 1
