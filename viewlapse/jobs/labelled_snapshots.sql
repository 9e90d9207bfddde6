-- Behaviour and churn label of every active viewer at each 14-day cutoff.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  span AS (SELECT min(watch_date) AS s, max(watch_date) AS t FROM clean),
  cuts AS (SELECT t - to_days(14 * k::INTEGER) AS cutoff FROM span, range(1, 1000) r(k)
           WHERE t - to_days(14 * k::INTEGER) - INTERVAL 30 DAY >= s)
SELECT cutoff, user_id,
       floor(epoch_us(cutoff) / 86400e6 - epoch_us(max(watch_date) FILTER (WHERE watch_date <= cutoff)) / 86400e6 + 1e-12)::INTEGER AS recency_days,
       count(*) FILTER (WHERE watch_date > cutoff - INTERVAL 7 DAY AND watch_date <= cutoff) AS sessions_7d,
       count(*) FILTER (WHERE watch_date > cutoff - INTERVAL 14 DAY AND watch_date <= cutoff) AS sessions_14d,
       count(*) FILTER (WHERE watch_date <= cutoff) AS sessions_30d,
       sum(watch_duration_minutes) FILTER (WHERE watch_date <= cutoff AND NOT isnan(watch_duration_minutes)) AS watch_minutes_30d,
       CASE WHEN count(*) FILTER (WHERE watch_date > cutoff) = 0 THEN 1 ELSE 0 END AS churn
FROM clean, cuts WHERE watch_date > cutoff - INTERVAL 30 DAY AND watch_date <= cutoff + INTERVAL 14 DAY
GROUP BY cutoff, user_id HAVING count(*) FILTER (WHERE watch_date <= cutoff) > 0
