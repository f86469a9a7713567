SELECT pattern, signal, count(*) AS bar_count, count(growth_future_30d) AS known_count,
       count(*) FILTER (growth_future_30d > 1) AS rise_count, avg(growth_future_30d) AS mean_growth
FROM (UNPIVOT ${all_candles} ON COLUMNS('^cdl') INTO NAME pattern VALUE signal)
JOIN ${price_features} USING (ticker, date)
WHERE signal != 0
GROUP BY pattern, signal
