SELECT ticker, date, (i + 1)::INT AS position, open, high, low, close, volume
FROM ${numbered_bars}
WHERE ticker = 'ZUVOQX'
