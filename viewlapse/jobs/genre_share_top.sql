-- Per user and global top-ten genre, the share of the user's genred sessions.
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
  n AS (SELECT genre, count(*) AS sessions FROM g WHERE genre IS NOT NULL GROUP BY genre),
  top AS (SELECT genre FROM n ORDER BY sessions DESC, genre LIMIT 10),
  tot AS (SELECT user_id, count(genre) AS total FROM g GROUP BY user_id),
  per AS (SELECT user_id, genre, count(*) AS k FROM g WHERE genre IS NOT NULL GROUP BY user_id, genre)
SELECT users.user_id, top.genre,
       CASE WHEN coalesce(tot.total, 0) = 0 THEN 0.0 ELSE coalesce(per.k, 0) / tot.total END AS share
FROM users CROSS JOIN top LEFT JOIN tot USING (user_id)
LEFT JOIN per ON per.user_id = users.user_id AND per.genre = top.genre
