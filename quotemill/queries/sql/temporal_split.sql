SELECT ticker, date, day_offset, split FROM ${split_prices}
