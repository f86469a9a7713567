-- The bars that had a finite close before the last 720 hours of deliveries.
SELECT DISTINCT ticker, date, true AS was_stored
FROM bars
WHERE isfinite(close) AND epoch_us(fetched_at) < (SELECT max(epoch_us(fetched_at)) FROM bars) - 720 * 3600000000
