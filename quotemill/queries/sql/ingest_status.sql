SELECT ticker, country,
       CASE WHEN count(bar_id) = 0 THEN 'no_data'
            WHEN count(*) FILTER (isfinite(close)) = 0 THEN 'no_valid_close'
            ELSE 'loaded' END AS status,
       count(bar_id) AS rows_landed,
       count(DISTINCT date) FILTER (isfinite(close)) AS valid_bars
FROM universe LEFT JOIN bars USING (ticker)
GROUP BY ticker, country
