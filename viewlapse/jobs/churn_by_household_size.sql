-- Churn rate at the 14-day horizon by household size.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  cut AS (SELECT max(watch_date) - INTERVAL 14 DAY AS c FROM clean),
  win AS (SELECT clean.*, c FROM clean, cut WHERE watch_date > c - INTERVAL 30 DAY AND watch_date <= c),
  kept AS (SELECT DISTINCT user_id FROM clean, cut WHERE watch_date > c),
  pop AS (SELECT DISTINCT user_id, c, CASE WHEN user_id IN (SELECT user_id FROM kept) THEN 0 ELSE 1 END AS churn FROM win),
  profile AS (SELECT * FROM subscribers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq DESC) = 1)
SELECT household_size, count(*) AS users, avg(churn) AS churn_rate FROM pop LEFT JOIN profile USING (user_id) GROUP BY household_size
