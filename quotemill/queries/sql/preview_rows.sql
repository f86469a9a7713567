SELECT row_number() OVER (ORDER BY ticker, date)::INT AS position, ticker, date, open, high, low, close, volume
FROM ${price_features}
QUALIFY position <= 5
