-- Churn among users at or above the 80th percentile share of each top-five device.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.* FROM clean, c WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  pop AS (SELECT f.user_id, CASE WHEN EXISTS (SELECT 1 FROM clean l, c WHERE l.user_id = f.user_id AND l.watch_date > c.cutoff)
                                 THEN 0 ELSE 1 END AS churn
          FROM (SELECT DISTINCT user_id FROM feat) f),
  cat AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1),
  g AS (SELECT user_id, device_type AS value FROM feat),
  top AS (SELECT value FROM g WHERE value IS NOT NULL GROUP BY value ORDER BY count(*) DESC, value LIMIT 5),
  tot AS (SELECT user_id, count(value) AS n FROM g GROUP BY user_id),
  per AS (SELECT user_id, value, count(*) AS k FROM g WHERE value IS NOT NULL GROUP BY ALL),
  shares AS (
    SELECT pop.user_id, pop.churn, top.value,
           CASE WHEN coalesce(tot.n, 0) = 0 THEN 0.0 ELSE coalesce(per.k, 0) / tot.n END AS share
    FROM pop CROSS JOIN top LEFT JOIN tot USING (user_id)
    LEFT JOIN per ON per.user_id = pop.user_id AND per.value = top.value),
  thr AS (SELECT value, quantile_cont(share, 0.8) AS threshold FROM shares GROUP BY value),
  cohort AS (SELECT s.value, avg(s.churn) AS churn_rate, count(*) AS users, any_value(t.threshold) AS threshold
             FROM shares s JOIN thr t USING (value) WHERE t.threshold > 0 AND s.share >= t.threshold GROUP BY s.value)
SELECT value AS device, churn_rate, users, threshold FROM cohort WHERE users >= 30
