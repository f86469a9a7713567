SELECT ticker, date, strftime(date, '%Y-%m-%d') AS date_text, year::VARCHAR AS year_text,
       monthname(date) AS month_name, weekday::VARCHAR AS weekday_text,
       date_trunc('month', date)::DATE AS month_start, date_trunc('quarter', date)::DATE AS quarter_start,
       CASE WHEN volume > 0 THEN ln(volume) END AS ln_volume
FROM ${price_features}
