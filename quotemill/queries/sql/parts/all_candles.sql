-- All 61 pattern columns.
SELECT *
FROM ${candles_body_shapes}
LEFT JOIN ${candles_bottoms} USING (ticker, date)
LEFT JOIN ${candles_crows} USING (ticker, date)
LEFT JOIN ${candles_doji} USING (ticker, date)
LEFT JOIN ${candles_five_bar_continuations} USING (ticker, date)
LEFT JOIN ${candles_gap_continuations} USING (ticker, date)
LEFT JOIN ${candles_gap_reversals} USING (ticker, date)
LEFT JOIN ${candles_hammers} USING (ticker, date)
LEFT JOIN ${candles_hikkake} USING (ticker, date)
LEFT JOIN ${candles_matching_prices} USING (ticker, date)
LEFT JOIN ${candles_necklines} USING (ticker, date)
LEFT JOIN ${candles_nested_bodies} USING (ticker, date)
LEFT JOIN ${candles_stars} USING (ticker, date)
LEFT JOIN ${candles_strike_breakaway} USING (ticker, date)
LEFT JOIN ${candles_white_advances} USING (ticker, date)
