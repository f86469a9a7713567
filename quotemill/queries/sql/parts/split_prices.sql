-- The stock table with each bar's split.
SELECT *, CASE WHEN 100 * day_offset <= 70 * max(day_offset) OVER () THEN 'train'
               WHEN 100 * day_offset <= 85 * max(day_offset) OVER () THEN 'validation'
               ELSE 'test' END AS split
FROM (SELECT *, (date - min(date) OVER ())::INT AS day_offset FROM ${price_features})
