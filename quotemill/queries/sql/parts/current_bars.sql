-- The newest version with a finite close of every ticker and date.
SELECT ticker, date, bar_id,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       close,
       volume::DOUBLE AS volume,
       CASE WHEN isfinite(dividends) THEN dividends END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN stock_splits END AS stock_splits
FROM bars
WHERE isfinite(close)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
