SELECT ticker, date, bar_id, open, high, low, close, volume FROM ${current_bars}
