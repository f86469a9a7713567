SELECT split, count(*) AS row_count,
       count(*) FILTER (is_positive_growth_30d_future = 1) AS positives,
       count(*) FILTER (growing_moving_average = 1) AS predicted_positives,
       count(*) FILTER (is_positive_growth_30d_future = 1 AND growing_moving_average = 1) AS true_positives,
       coalesce(true_positives / nullif(predicted_positives, 0), 0) AS "precision"
FROM ${split_prices}
GROUP BY split
