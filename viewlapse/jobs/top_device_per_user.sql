-- Favourite device per user by window rows received, and distinct devices.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  raw AS (SELECT * FROM watch_history WHERE user_id IS NOT NULL AND watch_date IS NOT NULL),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM raw),
  cat AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1),
  win AS (SELECT r.user_id, r.device_type, cat.genre_primary FROM raw r LEFT JOIN cat USING (movie_id), c
          WHERE r.watch_date > c.cutoff - INTERVAL 30 DAY AND r.watch_date <= c.cutoff),
  users AS (SELECT DISTINCT user_id FROM clean, c
            WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  n AS (SELECT user_id, device_type, count(*) AS k FROM win WHERE device_type IS NOT NULL GROUP BY ALL),
  best AS (SELECT user_id, device_type FROM n
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY k DESC, device_type) = 1),
  d AS (SELECT user_id, count(*) AS device_diversity FROM n GROUP BY user_id)
SELECT users.user_id, best.device_type AS top_device, coalesce(d.device_diversity, 0) AS device_diversity
FROM users LEFT JOIN best USING (user_id) LEFT JOIN d USING (user_id)
