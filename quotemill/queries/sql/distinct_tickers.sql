SELECT ticker, on_latest_date, count(*) OVER () AS ticker_count,
       count(*) FILTER (on_latest_date) OVER () AS latest_ticker_count
FROM (SELECT ticker, last_date = max(last_date) OVER () AS on_latest_date FROM ${ticker_coverage})
