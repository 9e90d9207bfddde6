-- Mean own-production flag of titles in a user's clean feature-window sessions.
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
  flag AS (
    SELECT movie_id, CASE
      WHEN is_original IS NULL THEN 0
      WHEN regexp_matches(trim(is_original), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
        THEN trunc(CAST(trim(is_original) AS DOUBLE))
      WHEN lower(trim(is_original)) IN ('true', 't', 'yes', 'y') THEN 1 ELSE 0 END AS flag
    FROM cat)
SELECT user_id, least(1.0, greatest(0.0, avg(coalesce(flag.flag, 0)))) AS original_share
FROM feat LEFT JOIN flag USING (movie_id) GROUP BY user_id
