WITH ranked AS ${ranked_bars}, picks AS (
    SELECT * FROM ranked
    WHERE score_rank >= (SELECT count(*) - 2 FROM ranked WHERE date = (SELECT max(date) FROM ranked))
    ORDER BY date DESC, score_rank DESC
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY date, score_rank)::INT AS position, date, score_rank, ticker, close, score
FROM picks
