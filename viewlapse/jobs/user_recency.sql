-- Last session in the 30-day feature window before the 14-day cutoff, and whole days to the cutoff.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean)
SELECT user_id, max(watch_date) AS last_watch,
       floor(epoch_us(max(c.cutoff) - max(watch_date)) / 86400000000.0)::INTEGER AS recency_days
FROM clean, c
WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff
GROUP BY user_id
