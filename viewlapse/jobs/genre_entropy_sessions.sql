-- Shannon entropy (nats) of genres over a user's clean feature-window sessions.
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
  g AS (SELECT f.user_id, cat.genre_primary AS genre FROM feat f LEFT JOIN cat USING (movie_id)),
  users AS (SELECT DISTINCT user_id FROM feat),
  n AS (SELECT user_id, genre, count(*) AS n FROM g WHERE genre IS NOT NULL GROUP BY user_id, genre),
  p AS (SELECT user_id, n / sum(n) OVER (PARTITION BY user_id) AS p FROM n),
  e AS (SELECT user_id, -sum(p * ln(p)) + 0.0 AS h FROM p GROUP BY user_id)
SELECT users.user_id, coalesce(e.h, 0.0) AS genre_entropy_30d FROM users LEFT JOIN e USING (user_id)
