-- The bars that have a 30-bar growth, ranked by it within their date.
SELECT ticker, date, close, growth_future_30d, growth_30d AS score,
       row_number() OVER (PARTITION BY date ORDER BY growth_30d DESC, ordinal)::INT AS score_rank
FROM ${price_features} JOIN universe USING (ticker)
WHERE growth_30d IS NOT NULL
