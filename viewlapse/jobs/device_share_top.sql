-- Per user and global top-five device, the share of the user's sessions with a known device.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.*, c.cutoff FROM clean, c
           WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  cat AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1),
  n AS (SELECT device_type, count(*) AS sessions FROM feat WHERE device_type IS NOT NULL GROUP BY device_type),
  top AS (SELECT device_type FROM n ORDER BY sessions DESC, device_type LIMIT 5),
  users AS (SELECT DISTINCT user_id FROM feat),
  tot AS (SELECT user_id, count(device_type) AS total FROM feat GROUP BY user_id),
  per AS (SELECT user_id, device_type, count(*) AS k FROM feat WHERE device_type IS NOT NULL GROUP BY ALL)
SELECT users.user_id, top.device_type AS device,
       CASE WHEN coalesce(tot.total, 0) = 0 THEN 0.0 ELSE coalesce(per.k, 0) / tot.total END AS share
FROM users CROSS JOIN top LEFT JOIN tot USING (user_id)
LEFT JOIN per ON per.user_id = users.user_id AND per.device_type = top.device_type
