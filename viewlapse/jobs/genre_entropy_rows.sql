-- Shannon entropy (nats) of genres weighted by window rows received.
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
  n AS (SELECT user_id, genre_primary, count(*) AS k FROM win WHERE genre_primary IS NOT NULL GROUP BY ALL),
  p AS (SELECT user_id, k / sum(k) OVER (PARTITION BY user_id) AS p FROM n),
  e AS (SELECT user_id, -sum(p * ln(p)) + 0.0 AS h FROM p GROUP BY user_id)
SELECT users.user_id, coalesce(e.h, 0.0) AS genre_entropy FROM users LEFT JOIN e USING (user_id)
