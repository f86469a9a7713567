WITH framed AS (
    SELECT *, list(close) OVER (w ROWS 29 PRECEDING) AS closes,
           close / nullif(lag(close, 1) OVER w, 0) AS growth_1d,
           close / nullif(lag(close, 3) OVER w, 0) AS growth_3d,
           close / nullif(lag(close, 7) OVER w, 0) AS growth_7d,
           close / nullif(lag(close, 30) OVER w, 0) AS growth_30d,
           close / nullif(lag(close, 90) OVER w, 0) AS growth_90d,
           close / nullif(lag(close, 365) OVER w, 0) AS growth_365d,
           lead(close, 30) OVER w / nullif(close, 0) AS growth_future_30d
    FROM ${current_bars} SEMI JOIN universe USING (ticker)
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits,
       year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday,
       growth_1d, growth_3d, growth_7d, growth_30d, growth_90d, growth_365d, growth_future_30d,
       CASE WHEN len(closes) >= 10 THEN list_sum(closes[-10:]) / 10 END AS sma10,
       CASE WHEN len(closes) >= 20 THEN list_sum(closes[-20:]) / 20 END AS sma20,
       CASE WHEN sma10 > sma20 THEN 1 ELSE 0 END AS growing_moving_average,
       (high - low) / nullif(close, 0) AS high_minus_low_relative,
       CASE WHEN len(closes) = 30 THEN list_stddev_samp(closes) * sqrt(252) END AS volatility,
       CASE WHEN growth_future_30d > 1 THEN 1 ELSE 0 END AS is_positive_growth_30d_future
FROM framed
WHERE date >= DATE '2000-01-01'
