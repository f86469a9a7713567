SELECT ticker, date, score, score_rank FROM ${price_features} LEFT JOIN ${ranked_bars} USING (ticker, date)
