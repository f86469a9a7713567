SELECT year(date)::INT AS year, score_rank, count(*) AS pick_count, count(growth_future_30d) AS known_count,
       count(*) FILTER (growth_future_30d > 1) AS hit_count, hit_count / nullif(known_count, 0) AS hit_rate
FROM ${ranked_bars}
WHERE score_rank <= 3
GROUP BY year(date), score_rank
