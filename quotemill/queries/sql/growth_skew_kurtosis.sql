WITH centred AS (
    SELECT ticker, growth_future_30d AS g, growth_future_30d - mean_growth_future_30d AS d FROM ${ticker_trend}
)
SELECT ticker, count(g) AS n,
       CASE WHEN min(g) < max(g) THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skewness,
       CASE WHEN min(g) < max(g) THEN avg(pow(d, 4)) / pow(avg(d * d), 2) - 3 END AS kurtosis
FROM centred
GROUP BY ticker
