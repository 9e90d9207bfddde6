-- Mean and population standard deviation of day gaps between a user's distinct active dates.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.*, c.cutoff FROM clean, c
           WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  d AS (SELECT DISTINCT user_id, CAST(watch_date AS DATE) AS day FROM feat),
  g AS (SELECT user_id, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap FROM d)
SELECT user_id, coalesce(avg(gap), 0.0) AS gap_mean_days_30d, coalesce(stddev_pop(gap), 0.0) AS gap_std_days_30d
FROM g GROUP BY user_id
