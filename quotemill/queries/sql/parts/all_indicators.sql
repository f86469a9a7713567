-- All 55 indicator columns.
SELECT *
FROM ${indicator_aroon}
LEFT JOIN ${indicator_bar_prices} USING (ticker, date)
LEFT JOIN ${indicator_commodity_channel} USING (ticker, date)
LEFT JOIN ${indicator_cycle_period} USING (ticker, date)
LEFT JOIN ${indicator_cycle_phase} USING (ticker, date)
LEFT JOIN ${indicator_directional_movement} USING (ticker, date)
LEFT JOIN ${indicator_macd} USING (ticker, date)
LEFT JOIN ${indicator_money_flow} USING (ticker, date)
LEFT JOIN ${indicator_price_oscillators} USING (ticker, date)
LEFT JOIN ${indicator_rate_of_change} USING (ticker, date)
LEFT JOIN ${indicator_relative_strength} USING (ticker, date)
LEFT JOIN ${indicator_stochastic} USING (ticker, date)
LEFT JOIN ${indicator_trend_mode} USING (ticker, date)
LEFT JOIN ${indicator_trix} USING (ticker, date)
LEFT JOIN ${indicator_true_range} USING (ticker, date)
LEFT JOIN ${indicator_ultimate_oscillator} USING (ticker, date)
LEFT JOIN ${indicator_volume_flow} USING (ticker, date)
