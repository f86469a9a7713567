WITH ranked AS (
    SELECT ticker, date, dense_rank() OVER (ORDER BY monthname(date)) AS m,
           dense_rank() OVER (ORDER BY weekday) AS w, dense_rank() OVER (ORDER BY ticker) AS t
    FROM ${price_features}
)
SELECT ticker, date, (m - 1)::INT AS month_slot, (max(m) OVER () + w - 1)::INT AS weekday_slot,
       (max(m) OVER () + max(w) OVER () + t - 1)::INT AS ticker_slot,
       (max(m) OVER () + max(w) OVER () + max(t) OVER ())::INT AS slot_count
FROM ranked
