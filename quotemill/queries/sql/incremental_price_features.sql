SELECT * EXCLUDE (was_stored), was_stored IS NULL AS is_new
FROM ${price_features} LEFT JOIN ${old_bar_keys} USING (ticker, date)
