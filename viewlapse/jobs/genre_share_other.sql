-- Per user, share of genred sessions outside the global top-ten genres.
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
  s AS (SELECT user_id, count(g.genre) AS total, count(top.genre) AS in_top
        FROM g LEFT JOIN top ON g.genre = top.genre GROUP BY user_id)
SELECT user_id, CASE WHEN total = 0 THEN 1.0 ELSE greatest(0.0, 1.0 - in_top / total) END AS genre_share_other
FROM s
