SELECT row_number() OVER (ORDER BY date, score_rank)::INT AS position, date, score_rank, ticker, close, score
FROM (SELECT * FROM ${ranked_bars} WHERE score_rank <= 3 ORDER BY date DESC, score_rank DESC LIMIT 10)
