SELECT table_name, CASE WHEN row_count > 0 THEN 'loaded' ELSE 'missing' END AS status,
       row_count, first_date, last_date
FROM (
    SELECT 'price_features', count(*), min(date), max(date) FROM ${price_features}
    UNION ALL SELECT 'index_features', count(*), min(date), max(date) FROM ${index_features}
    UNION ALL SELECT 'macro_features', count(*), min(date), max(date) FROM ${macro_features}
) AS sizes (table_name, row_count, first_date, last_date)
