-- Churn by whether viewers finish less or more of what they start than before.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  cut AS (SELECT max(watch_date) - INTERVAL 14 DAY AS c FROM clean),
  win AS (SELECT clean.*, c FROM clean, cut WHERE watch_date > c - INTERVAL 30 DAY AND watch_date <= c),
  kept AS (SELECT DISTINCT user_id FROM clean, cut WHERE watch_date > c),
  pop AS (SELECT DISTINCT user_id, c, CASE WHEN user_id IN (SELECT user_id FROM kept) THEN 0 ELSE 1 END AS churn FROM win),
  rates AS (SELECT user_id, watch_date > c - INTERVAL 14 DAY AS late, progress_percentage / 100 AS r FROM win
            WHERE progress_percentage BETWEEN 0 AND 100 AND NOT isnan(progress_percentage)),
  means AS (SELECT user_id, round(avg(r) FILTER (WHERE late), 9) AS a, round(avg(r) FILTER (WHERE NOT late), 9) AS b FROM rates GROUP BY user_id)
SELECT CASE WHEN a < b THEN 'declining' WHEN a > b THEN 'rising' WHEN a = b THEN 'steady' ELSE 'unknown' END AS trend,
       count(*) AS users, avg(churn) AS churn_rate
FROM pop LEFT JOIN means USING (user_id) GROUP BY trend
