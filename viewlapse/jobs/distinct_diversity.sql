-- Distinct titles, genres and devices per user in the feature window.
WITH clean AS (
  SELECT * FROM watch_history
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND watch_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingest_seq DESC) = 1),
  c AS (SELECT max(watch_date) - INTERVAL 14 DAY AS cutoff FROM clean),
  feat AS (SELECT clean.*, c.cutoff FROM clean, c
           WHERE watch_date > c.cutoff - INTERVAL 30 DAY AND watch_date <= c.cutoff),
  cat AS (
    SELECT movie_id, title, genre_primary, CASE WHEN duration_minutes > 0 THEN duration_minutes END AS runtime,
           is_original
    FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY (added_to_platform IS NULL) DESC, added_to_platform DESC, ingest_seq DESC) = 1),
  rated AS (
    SELECT f.*, cat.title, cat.genre_primary,
           CASE WHEN progress_percentage / 100.0 BETWEEN 0 AND 1 THEN progress_percentage / 100.0 END AS completion_rate,
           CASE WHEN cat.runtime > 0 AND watch_duration_minutes / cat.runtime BETWEEN 0 AND 3
                THEN watch_duration_minutes / cat.runtime END AS watch_ratio
    FROM feat f LEFT JOIN cat USING (movie_id))
SELECT user_id, count(DISTINCT title) AS unique_titles, count(DISTINCT genre_primary) AS unique_genres,
       count(DISTINCT device_type) AS unique_devices
FROM rated GROUP BY user_id
