SELECT row_number() OVER (ORDER BY date DESC, score_rank)::INT AS position, date, score_rank, ticker, close, score
FROM ${ranked_bars}
QUALIFY position <= 10
