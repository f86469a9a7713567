SELECT ticker, date, country, ordinal, bar_id, open, high, low, close, volume
FROM ${current_bars} JOIN universe USING (ticker)
