SELECT *
FROM ${price_features}
LEFT JOIN ${all_indicators} USING (ticker, date)
LEFT JOIN ${all_candles} USING (ticker, date)
LEFT JOIN (SELECT * EXCLUDE (month) FROM ${macro_features}) USING (date)
LEFT JOIN ${index_features} USING (date)
