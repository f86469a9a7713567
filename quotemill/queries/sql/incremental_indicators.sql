SELECT ticker, date, rsi, macd, macdsignal, atr, obv, was_stored IS NULL AS is_new
FROM ${indicator_relative_strength}
JOIN ${indicator_macd} USING (ticker, date)
JOIN ${indicator_true_range} USING (ticker, date)
JOIN ${indicator_volume_flow} USING (ticker, date)
LEFT JOIN ${old_bar_keys} USING (ticker, date)
