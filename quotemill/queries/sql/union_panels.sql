SELECT panel, ticker, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume::DOUBLE AS volume
FROM (
    SELECT 'stock' AS panel, * FROM bars
    UNION ALL BY NAME
    SELECT 'index' AS panel, symbol AS ticker, date, close FROM index_bars
)
