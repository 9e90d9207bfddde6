-- Share of a user's feature-window sessions on Saturday or Sunday.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.*, c.cutoff FROM clean, c
           WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff)
SELECT user_id, avg(CASE WHEN dayofweek(watch_date) IN (0, 6) THEN 1.0 ELSE 0.0 END) AS weekend_share_30d
FROM feat GROUP BY user_id
